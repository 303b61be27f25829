"""Phrases whose words stand together more often than chance, mined level by level.

A phrase can only be frequent if it is frequent without its last word and without its first. Each level
therefore reads the texts once and counts only phrases both of whose shorter ones may be frequent, which a
bitmap of fixed size tells. Tasks add up the counts of their texts, and the sums over all tasks decide.

Frequent words are numbered, so a phrase is one or two whole numbers in the shuffle. No phrases pass through
the driver: it gets the codes of frequent words, part by part, and the bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm import buffers, corpus, repeats

#: Characters that end a piece of text; no phrase reaches across one.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
#: Phrases that one broadcast trie holds; those of the vocabulary are single words.
TRIE_PHRASES = 1_000_000
#: Bits of the table that tells which phrases may be frequent; its size never grows.
FILTER_BITS = 1 << 25
#: Bits that Spark gathers in one row of that table.
ROW_BITS = 1 << 15
#: Bytes of text that a task counts at a time.
SLICE_BYTES = 1 << 21
#: Counts that a task gathers before it adds up those of equal phrases.
GATHERED_COUNTS = 1 << 18
#: Parts of a language's phrases, which are ranked apart before the final ranking.
RANKING_PARTS = 32
UNKNOWN = "und"

_LOWER = buffers.lower_ascii()
_WORD = buffers.byte_class(b" \t" + SEPARATORS, inverted=True)
_SEPARATOR = buffers.byte_class(SEPARATORS)


@dataclass(frozen=True)
class Trie:
    """Phrases of one length. For each depth, the sorted hashes of a state and the word that leads on from it."""

    edges: list[np.ndarray]
    accepts: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray, keys: np.ndarray) -> Trie:
        """Of a row of word codes for each phrase; `keys` are what their last states accept."""
        edges, state = [], np.zeros(len(phrases), dtype=np.int64)
        for codes in phrases.T:
            own, state = np.unique(codes ^ buffers.mixed(state.astype(np.uint64)), return_inverse=True)
            edges.append(own)
        accepts = np.zeros(len(edges[-1]), dtype=np.int64)
        accepts[state] = keys
        return cls(edges, accepts)

    def states(self, codes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase starts, and the states that accept it. `linked`: whether a word and the next share a piece."""
        at, state = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
        for step, edges in enumerate(self.edges):
            if step:
                going = (at + step < len(codes)) & linked[at + step - 1]
                at, state = at[going], state[going]
            wanted = codes[at + step] ^ buffers.mixed(state.astype(np.uint64))
            state = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
            going = edges[state] == wanted
            at, state = at[going], state[going]
        return at, state


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice of texts: lower-case bytes, word starts and ends, word codes, links to the next word, and each word's language."""
    for batch in repeats.in_parts(batches):
        langs = batch.column("lang").dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in langs.dictionary.to_pylist()], np.uint64)
        lang = langs.indices.to_numpy(zero_copy_only=False)
        data, bounds = buffers.text_buffer(batch.column("text"))
        for lo, hi in buffers.slices(bounds, SLICE_BYTES):
            own, at = _LOWER[data[bounds[lo] : bounds[hi]]], bounds[lo : hi + 1] - bounds[lo]
            starts, ends, first = buffers.word_bounds(own, at, _WORD)
            if not len(starts):
                continue
            text = np.repeat(np.arange(lo, hi), np.diff(first))
            codes = buffers.mixed(buffers.word_codes(own, starts, ends) ^ seeds[lang[text]])
            breaks = np.concatenate([[0], np.cumsum(_SEPARATOR[own], dtype=np.int32)])
            linked = np.zeros(len(starts), dtype=bool)
            linked[:-1] = (text[1:] == text[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
            yield own, starts, ends, codes, linked, langs.dictionary.take(pa.array(lang[text]))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words. A null word stands for all words of its language."""
    for data, starts, ends, codes, _, lang in _slices(batches):
        _, at, count = np.unique(codes, return_index=True, return_counts=True)
        whole = data.tobytes()
        words = [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        totals = lang.value_counts()
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([lang.take(pa.array(at)), totals.field("values")]),
                pa.array(words + [None] * len(totals), pa.binary()).cast(pa.string()),
                pa.concat_arrays([pa.array(count, pa.int64()), totals.field("counts")]),
            ],
            names=["lang", "word", "count"],
        )


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each word the code that it has in texts."""
    for batch in batches:
        data, bounds = buffers.text_buffer(batch.column("word"))
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in batch.column("lang").to_pylist()], np.uint64)
        codes = buffers.mixed(buffers.word_codes(data[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0], bounds[1:] - bounds[0]) ^ seeds)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], names=["lang", "word", "count", "code"])


def _vocabulary(words: DataFrame) -> tuple[list[Broadcast], int]:
    """Broadcast tries that number the words from 1, and the bits that a number takes."""
    tries, numbered = [], 0
    parts = -(-words.count() // TRIE_PHRASES)
    for k in range(parts):
        codes = words.where(F.pmod(F.xxhash64("code"), F.lit(parts)) == k).select("code").toArrow().column("code").to_numpy().view(np.uint64)
        if len(codes):
            trie = Trie.build(codes[:, None], np.arange(numbered + 1, numbered + len(codes) + 1))
            tries.append(words.sparkSession.sparkContext.broadcast(trie))
            numbered += len(codes)
    return tries, max(1, numbered.bit_length())


def _numbers(tries: list[Broadcast], codes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The number of each word, 0 for words that aren't frequent."""
    out = np.zeros(len(codes), dtype=np.int64)
    for trie in tries:
        at, state = trie.value.states(codes, linked)
        out[at] = trie.value.accepts[state]
    return out


def _numbered(tries: list[Broadcast]):
    """Gives words their numbers in place of their codes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            numbers = pa.array(_numbers(tries, codes, np.zeros(len(codes), dtype=bool)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.select(["lang", "word", "count"]).columns, numbers], names=["lang", "word", "count", "code"])

    return scan


def _places(numbers: list[np.ndarray]) -> np.ndarray:
    """Where the bitmap tells whether phrases of these words may be frequent."""
    out = numbers[0].astype(np.uint64)
    for number in numbers[1:]:
        out = buffers.mixed(out * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64))
    return (out & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _added_up(counts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Counts with those of equal phrases added up, as far as GATHERED_COUNTS of them reach. All columns but count_all tell phrases apart."""
    gathered, size = [], 0
    for table in counts:
        gathered.append(table)
        size += len(table)
        if size > GATHERED_COUNTS:
            whole = _sums(gathered)
            # Counts that hardly repeat are passed on; otherwise adding them up again and again would take longer than it saves.
            gathered, size = ([], 0) if len(whole) > GATHERED_COUNTS // 2 else ([whole], len(whole))
            if not gathered:
                yield whole
    if gathered:
        yield _sums(gathered)


def _sums(counts: list[pa.Table]) -> pa.Table:
    if len(counts) == 1:
        return counts[0]
    names = counts[0].column_names
    keys = [name for name in names if name != "count_all"]
    return pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([("count_all", "sum")]).rename_columns({"count_all_sum": "count_all"}).select(names)


def _counted(tries: list[Broadcast], bits: int, length: int, frequent: Broadcast | None):
    """Counts of phrases of `length` frequent words. With a bitmap, only of those whose two shorter phrases are in it."""
    room = 63 // bits

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for _, _, _, codes, linked, _ in _slices(batches):
            numbers = _numbers(tries, codes, linked)
            pairs = linked[:-1] & (numbers[:-1] > 0) & (numbers[1:] > 0)
            going = pairs
            for k in range(1, length - 1):
                going = going[:-1] & pairs[k:]
            at = np.flatnonzero(going)
            if frequent is not None:
                for first in (0, 1):
                    place = _places([numbers[at + first + k] for k in range(length - 1)])
                    at = at[(frequent.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            packed = {f"part{k}": sum(numbers[at + j] << (bits * (j - k)) for j in range(k, min(length, k + room))) for k in range(0, length, room)}
            yield pa.table(packed).group_by(list(packed), use_threads=False).aggregate([([], "count_all")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(counts(batches)):
            yield from table.combine_chunks().to_batches()

    return scan


def _unpacked(bits: int, length: int):
    """The word numbers of counted phrases, and their places in the bitmap."""
    room = 63 // bits

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [batch.column(f"part{k // room * room}").to_numpy() >> (bits * (k % room)) & (2**bits - 1) for k in range(length)]
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * length), pa.array(np.stack(numbers, axis=1).astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([codes, batch.column("a"), pa.array(_places(numbers))], names=["codes", "a", "place"])

    return scan


def _bitmap(places: DataFrame) -> np.ndarray:
    """A bit for each place."""
    out = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    row = F.floor(F.col("place") / ROW_BITS).alias("row")
    for r in places.groupBy(row).agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("bits")).toLocalIterator():
        out[r.row] = np.frombuffer(r.bits, dtype=np.uint8)
    return out.ravel()


def frequent_phrases(texts: DataFrame, words: DataFrame, tries: list[Broadcast], bits: int, least: int, longest: int) -> DataFrame:
    """Word numbers and counts of all phrases of up to `longest` words that stand at least `least` times."""
    found, frequent = words.select(F.array("code").alias("codes"), F.col("count").alias("a")), None
    for length in range(2, longest + 1) if tries else ():
        parts = [f"part{k}" for k in range(0, length, 63 // bits)]
        counts = texts.mapInArrow(_counted(tries, bits, length, frequent), ", ".join(f"{p} long" for p in [*parts, "count_all"])).groupBy(*parts).agg(F.sum("count_all").alias("a"))
        level = counts.where(F.col("a") >= least).mapInArrow(_unpacked(bits, length), "codes array<int>, a long, place long").checkpoint()
        found = found.unionByName(level.select("codes", "a"))
        if length < longest:
            bitmap = _bitmap(level)
            if not bitmap.any():
                break
            frequent = texts.sparkSession.sparkContext.broadcast(bitmap)
    return found


def _whole(column: str) -> Column:
    """A count as a decimal, in which products of three counts are exact."""
    return F.col(column).cast("decimal(19,0)")


def scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two and more words with their weakest cut: codes, lang, part (of the language), phrase, a, l, r, n and score."""
    size = F.size("codes")
    longer = phrases.where(size > 1)
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", F.slice("codes", F.lit(1), F.col("k"))).withColumn("right", F.slice("codes", F.col("k") + 1, size - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("codes").alias(side), F.col("a").alias(name)), side)
    spelled = (
        longer.select("codes", F.posexplode("codes").alias("place", "code"))
        .join(words.select("code", "lang", "word"), "code")
        .groupBy("codes")
        .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .select("codes", "lang", F.array_join("spelled.word", " ").alias("phrase"))
    )
    # A language may hold most phrases, so its total is copied to each of its parts.
    shared = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(RANKING_PARTS - 1))))
    cuts = cuts.join(spelled, "codes").withColumn("part", F.pmod(F.xxhash64("codes"), F.lit(RANKING_PARTS)).cast("int")).join(shared, ["lang", "part"])
    products = cuts.withColumn("above", _whole("a") * _whole("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("below", _whole("l") * _whole("r"))
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return products.groupBy("codes", "lang", "part", "phrase", "a", "n").agg(weakest).select("codes", "lang", "part", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words are bound most strongly.

    Takes text and lang; other columns are left out. Texts are lower-cased (A-Z) and split into pieces at
    SEPARATORS and into words at spaces and tabs. A phrase of 2 to `longest` words counts if it stands at least
    `least` times (a), overlaps included. Cut in two, its parts stand l and r times; its score is
    1000 * a * n / (l * r), rounded down, at the cut that makes it lowest, where n counts the language's words.
    Phrases that never stand outside a longer one are left out. Returns the first `top` by score, count and
    phrase: lang, rank, phrase, a, l, r, n and score. A null text holds no words; a null lang is UNKNOWN.
    Repeated rows count again. An empty table gives an empty result.

    Words are told apart by 64-bit hashes of language and spelling.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text")).where("text is not null")
    counts = texts.mapInArrow(_words, "lang string, word string, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))
    counts = counts.where((F.col("count") >= least) | F.col("word").isNull()).mapInArrow(_coded, "lang string, word string, count long, code long").checkpoint()
    words, totals = counts.where("word is not null"), counts.where("word is null").select("lang", F.col("count").alias("n"))
    tries, bits = _vocabulary(words)
    words = words.mapInArrow(_numbered(tries), "lang string, word string, count long, code int")
    phrases = frequent_phrases(texts, words, tries, bits, least, longest)
    size = F.size("codes")
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("codes", F.lit(1), size - 1), F.slice("codes", F.lit(2), size - 1))).alias("codes"), "a")
    inner = inner.groupBy("codes").agg(F.max("a").alias("inside"))
    alone = scored(phrases, words, totals).join(inner, "codes", "left").where("inside is null or inside < a")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    first = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(corpus.table(spark, tables, "documents"))

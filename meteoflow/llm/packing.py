"""Packing of tokenized documents into fixed-length training sequences.

Documents become pieces of at most one sequence. Groups of pieces are packed best-fit first; a swap-based
local search then empties the least filled bins: it moves a piece into a gap, or exchanges one piece for a
smaller one or for two smaller ones of another bin, always so that the sum of squared fills grows. What
lies in the emptiest bins of all groups is packed again together, until one group is left.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import buffers, corpus

#: Pieces that one task packs at a time.
GROUP = 16_384
#: Emptiest bins of a group whose pieces get another turn.
RETRIED = 12
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Bytes of text that are looked up at a time.
SLICE_BYTES = 1 << 20
_WORD = buffers.byte_class(buffers.SPACE_BYTES, inverted=True)
_LOWER = buffers.lower_ascii()
_CLOSING = buffers.byte_class(b".,")
_BLANK = buffers.byte_class(b" \n")
_LETTER = buffers.byte_class(bytes(range(97, 123)))
#: Second bytes of the accented Latin letters that UTF-8 writes after 0xC3.
_ACCENTED = buffers.byte_class(bytes(b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)))


class WordTable:
    """Where each known word's ids stand in a common array; words are known by their 64-bit hash, which is not zero."""

    def __init__(self, words: int) -> None:
        self.keys = np.zeros(1 << (2 * words).bit_length(), dtype=np.uint64)
        self.starts, self.sizes = np.zeros(len(self.keys), np.int64), np.zeros(len(self.keys), np.int64)
        self.ids, self.used, self.words = np.zeros(1 << 16, np.uint32), 0, 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        at = (hashes & mask).astype(np.int64)
        held = self.keys[at]
        going = np.flatnonzero((held != hashes) & (held != 0))
        while len(going):
            at[going] = (at[going] + 1) & int(mask)
            held = self.keys[at[going]]
            going = going[(held != hashes[going]) & (held != 0)]
        return np.where(self.keys[at] == hashes, at, -1)

    def add(self, hashes: np.ndarray, ids: list[list[int]]) -> None:
        """Takes up words that are new and distinct."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += int(sizes.sum())
        if self.used > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(max(self.used, len(self.ids)), np.uint32))
        self.ids[self.used - int(sizes.sum()) : self.used] = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        self.words += len(ids)
        at, left = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64), np.arange(len(hashes))
        while len(left):
            place, first = np.unique(at[left], return_index=True)
            own = left[first[self.keys[place] == 0]]  # of several words for one free place, the first takes it
            self.keys[at[own]], self.starts[at[own]], self.sizes[at[own]] = hashes[own], starts[own], sizes[own]
            left = left[self.keys[at[left]] != hashes[left]]
            at[left] = (at[left] + 1) & (len(self.keys) - 1)


class WordTokenizer:
    """Ids by a lower-casing tokenizer that never joins text across white space; every distinct word is encoded once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), WordTable(KNOWN_WORDS)

    @staticmethod
    def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-case bytes, starts and ends of words, and the index of each text's first word."""
        lower = _LOWER[data]
        before, after = np.concatenate([[0], lower[:-1]]), np.concatenate([lower[1:], [0]])
        # A full stop or comma after a Latin letter that closes a word: the tokenizer takes it apart from the word anyway.
        letter = _LETTER[before]
        letter[2:] |= (lower[:-2] == 0xC3) & _ACCENTED[before[2:]]
        apart = _CLOSING[lower] & letter & _BLANK[after]
        # Special tokens are told from ordinary text by their case, so a text that may hold one stays as it is.
        special = np.flatnonzero((data == 0x3C) & (after == 0x7C))
        for text in np.unique(np.searchsorted(bounds, special, "right") - 1).tolist():
            own = slice(bounds[text], bounds[text + 1])
            lower[own], apart[own] = data[own], False
        starts, ends, _ = buffers.word_bounds(lower, bounds, _WORD)
        cuts = np.setdiff1d(np.flatnonzero(apart), starts, assume_unique=True)
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        return lower, starts, ends, np.searchsorted(starts, bounds)

    def encode(self, data: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, `end` after each, and where each text's ids begin (one entry more at the end)."""
        lower, starts, ends, first = self.words(data, bounds)
        hashes = np.maximum(buffers.word_codes(lower, starts, ends), np.uint64(1))
        at = self.known.find(hashes)
        if (at < 0).any():
            new, own = np.unique(hashes[at < 0], return_index=True)
            if self.known.words + len(new) > KNOWN_WORDS:
                self.known = WordTable(max(KNOWN_WORDS, len(hashes)))
                new, own = np.unique(hashes, return_index=True)
            else:
                own = np.flatnonzero(at < 0)[own]
            whole = lower.tobytes()
            spelled = [whole[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]
            for k in range(0, len(new), 4096):
                found = self.tokenizer.encode_batch_fast(spelled[k : k + 4096], add_special_tokens=False)
                self.known.add(new[k : k + 4096], [f.ids for f in found])
            at = self.known.find(hashes)
        sizes, places = self.known.sizes[at], self.known.starts[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.known.ids[np.repeat(places - before[:-1], sizes) + np.arange(before[-1])]
        edges = before[first]
        return np.insert(ids, edges[1:], end).astype("<u4"), edges + np.arange(len(edges))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that its words outlast a task."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 1) -> DataFrame:
    """Tokenizes every text, adds the id `end`, and cuts what is longer than a sequence."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _tokenizer(tokenizer)
        for batch in batches:
            data, bounds = buffers.text_buffer(batch.column("text"))
            for lo, hi in buffers.slices(bounds, SLICE_BYTES):
                ids, edges = words.encode(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo], end)
                lengths = np.diff(edges)
                number = -(-lengths // capacity)
                text = np.repeat(np.arange(hi - lo), number)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(lengths[text] - start, capacity)
                at, whole = edges[text] + start, memoryview(ids)
                sums = [zlib.crc32(whole[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(lo + text)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of every piece: longest first, each into the fullest bin that holds it."""
    bins, gaps, count = np.zeros(len(lengths), dtype=np.int64), [], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(gaps, (size, -1))
        if at < len(gaps):
            gap, target = gaps.pop(at)
        else:
            gap, target, count = capacity, count, count + 1
        bins[i] = target
        if gap > size:
            insort(gaps, (gap - size, target))
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: takes pieces out of the least filled bin while that raises the sum of squared fills, and goes on while bins empty."""
    bins = bins.copy()
    fills = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    while np.count_nonzero(fills) > least:
        source = int(np.argmin(np.where(fills > 0, fills, capacity + 1)))
        kept = bins.copy(), fills.copy()
        progress = True
        while progress and fills[source]:
            progress = False
            order = np.lexsort((lengths, bins))
            pair = np.flatnonzero(bins[order][1:] == bins[order][:-1])
            for i in sorted(np.flatnonzero(bins == source).tolist(), key=lambda i: -lengths[i]):
                size, gaps = lengths[i], capacity - fills
                gaps[source] = -1
                gaps[fills == 0] = -1
                target = int(np.argmin(np.where(gaps >= size, gaps, capacity + 1)))
                back: list[int] = []
                if gaps[target] < size:  # no gap takes it: give back one smaller piece, or two
                    gain = np.where((bins != source) & (gaps[bins] + lengths >= size), size - lengths, 0)
                    one, two = order[pair], order[pair + 1]
                    both = lengths[one] + lengths[two]
                    gain_two = np.where((bins[one] != source) & (gaps[bins[one]] + both >= size), size - both, 0)
                    best, best_two = int(gain.argmax()), int(gain_two.argmax()) if len(pair) else -1
                    if best_two >= 0 and gain_two[best_two] > gain[best]:
                        back = [int(one[best_two]), int(two[best_two])]
                    elif gain[best] > 0:
                        back = [best]
                    else:
                        continue
                    target = int(bins[back[0]])
                bins[i] = target
                bins[back] = source
                moved = int(size - lengths[back].sum())
                fills[target] += moved
                fills[source] -= moved
                progress = True
                break
        if fills[source]:
            return kept[0]
    return bins


def _pack(capacity: int, turn: int, last: bool):
    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = rows.column("length").to_numpy().astype(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        heads = np.concatenate([[True], np.diff(bins[order]) > 0])
        offsets = np.zeros(len(bins), dtype=np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(heads, before, 0))
        fills = np.bincount(bins, lengths)
        again = np.zeros(len(fills), dtype=bool)
        if not last:
            again[np.argsort(np.where((fills > 0) & (fills < capacity), fills, capacity + 1), kind="stable")[:RETRIED]] = True
            again &= fills < capacity
        sequence = (np.int64(turn) << 56) + (np.int64(key[0].as_py()) << 20) + bins
        kept = rows.drop_columns(["group"])
        return kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets)).append_column("again", pa.array(again[bins]))

    return pack


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Packs all documents into as few sequences of `capacity` tokens as the search finds.

    `tokenizer` is the path of a tokenizer file that every executor can read. Each document's ids are followed
    by id 1; only documents longer than a sequence are cut. Returns one row per piece: doc_id, piece, start
    (in its document), length, ids_crc32 (of the ids as little-endian 32-bit integers), sequence_id and
    offset. Other columns are left out. Null and empty texts are the one closing id. Rows may repeat or lack
    a doc_id; each is packed. An empty table gives an empty result.
    """
    rest = pieces(docs, tokenizer, capacity).checkpoint()
    columns, done, turn = [*rest.columns, "sequence_id", "offset"], [], 0
    while True:
        groups = max(1, -(-rest.count() // GROUP))
        schema = f"{PIECES}, sequence_id long, offset long, again boolean"
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups)))
        packed = dealt.groupBy("group").applyInArrow(_pack(capacity, turn, last=groups == 1), schema).checkpoint()
        done.append(packed.where("not again").select(columns))
        if groups == 1:
            break
        rest, turn = packed.where("again").select(*rest.columns), turn + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def best_fit_packing(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, by the word-level BPE vocabulary in the folder TOKENIZER_DIR."""
    return pack(corpus.table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

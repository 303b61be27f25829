"""Benchmark decontamination with a distributed positional inverted index.

`build_index` turns documents into index segments: each row holds the sorted terms of about a megabyte of
text and, for every term, the places where it stands. `find` looks phrases up in each segment on its own.
It starts from the phrase's rarest term there and intersects the other terms' lists, shifted by their
offsets, so a phrase with one absent term costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import buffers, corpus
from meteoflow.session import work_dir

#: Bytes of text in an index segment.
SEGMENT_BYTES = 1 << 20
#: Bytes of benchmark text that are looked up at a time, and so sent to every task. Larger benchmarks take more turns.
BLOCK_BYTES = 4 << 20

SEGMENTS = "segment long, doc_ids array<long>, doc_starts array<int>, terms array<long>, ends array<int>, places binary"
MATCHES = "segment long, position int, doc_id long, n_words long, matches array<struct<first:int, length:int, item:string, shift:int>>"


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words (ASCII letters and digits, and all that is not ASCII), and each text's first word."""
    members = np.zeros(256, dtype=bool)
    members[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    data = buffers.lower_ascii()[data]
    starts, ends, words = buffers.word_bounds(data, bounds, members)
    return buffers.word_codes(data, starts, ends), words


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of the documents (doc_id, text); texts stay whole within a segment."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id")
            data, bounds = buffers.text_buffer(batch.column("text"))
            for lo, hi in buffers.slices(bounds, SEGMENT_BYTES):
                codes, words = _terms(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
                order = np.argsort(codes, kind="stable")
                ends = np.flatnonzero(np.diff(codes[order], append=~codes[order][-1:])) + 1 if len(codes) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment], pa.int64()),
                        pa.array([ids.slice(lo, hi - lo)], pa.list_(pa.int64())),
                        pa.array([words.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([codes[order][ends - 1].view(np.int64)], pa.list_(pa.int64())),
                        pa.array([ends.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([order.astype(np.int32).tobytes()], pa.binary()),
                    ],
                    names=["segment", "doc_ids", "doc_starts", "terms", "ends", "places"],
                )
                segment += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, SEGMENTS)


def phrases(items: list[tuple[str, str]], window: int) -> dict[int, tuple[np.ndarray, list[str]]]:
    """Distinct windows of the items' texts, by length: rows of term hashes, and the item of each row."""
    out: dict[int, tuple[list[np.ndarray], list[str]]] = {}
    for item, text in items:
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        codes, _ = _terms(raw, np.array([0, len(raw)]))
        if size := min(window, len(codes)):
            rows, names = out.setdefault(size, ([], []))
            own = np.unique(np.lib.stride_tricks.sliding_window_view(codes, size), axis=0)
            rows.append(own)
            names += [item] * len(own)
    return {size: (np.concatenate(rows), names) for size, (rows, names) in out.items()}


def intersect(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a phrase whose terms stand at `lists`, in phrase order, and how far terms are from their exact places."""
    rarest = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[rarest[0]].astype(np.int64) - rarest[0]
    shift = np.zeros(len(starts), dtype=np.int64)
    for i in rarest[1:]:
        if not len(starts):
            break
        places = lists[i].astype(np.int64) - i
        at = np.searchsorted(places, starts)
        gap = np.minimum(np.abs(places[np.minimum(at, len(places) - 1)] - starts), np.abs(places[np.maximum(at - 1, 0)] - starts))
        shift, starts = np.maximum(shift, gap)[gap <= slack], starts[gap <= slack]
    return starts, shift


def _look_up(wanted: dict[int, tuple[np.ndarray, list[str]]], slack: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids = batch.column("doc_ids")[k].values
                words, terms, ends = (batch.column(c)[k].values.to_numpy() for c in ("doc_starts", "terms", "ends"))
                places, terms = np.frombuffer(batch.column("places")[k].as_buffer(), dtype=np.int32), terms.view(np.uint64)
                found: list[list[tuple[int, int, str, int]]] = [[] for _ in range(len(ids))]
                for size, (rows, names) in wanted.items() if len(terms) else ():
                    at = np.minimum(np.searchsorted(terms, rows), len(terms) - 1)
                    for i in np.flatnonzero((terms[at] == rows).all(axis=1)):
                        starts, shift = intersect([places[ends[t - 1] if t else 0 : ends[t]] for t in at[i].tolist()], slack)
                        doc = np.searchsorted(words, np.maximum(starts, 0), "right") - 1
                        for d, s, far in zip(doc.tolist(), starts.tolist(), shift.tolist(), strict=True):
                            if s >= words[d] and s + size <= words[d + 1]:
                                found[d].append((s - int(words[d]), size, names[i], far))
                matches = [[dict(zip(("first", "length", "item", "shift"), m, strict=True)) for m in own] for own in found]
                kind = pa.list_(pa.struct([("first", pa.int32()), ("length", pa.int32()), ("item", pa.string()), ("shift", pa.int32())]))
                segment, position = pa.repeat(batch.column("segment")[k], len(ids)), pa.array(np.arange(len(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([segment, position, ids, pa.array(np.diff(words).astype(np.int64)), pa.array(matches, kind)], names=["segment", "position", "doc_id", "n_words", "matches"])

    return scan


def find(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 0) -> DataFrame:
    """Looks up every `window`-word phrase of the items in the index; an item with fewer words is one phrase.

    Returns one row per indexed document: doc_id, n_words and matches, each with its first word, length,
    item and shift. With slack 0 all matches are exact (shift 0). A larger slack also returns proximity
    matches, whose terms stand up to `slack` words from their places in the phrase. Items are taken in
    blocks of bounded size, so a benchmark of any size fits.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        part = index.mapInArrow(_look_up(phrases([(r.item, r.text) for r in own], window), slack), MATCHES)
        out = part if out is None else out.unionByName(part)
    if blocks == 1:
        return out.drop("segment", "position")
    # Documents are told apart by their place in the index, since ids can be null or repeated.
    whole = out.groupBy("segment", "position").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return whole.drop("segment", "position")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Tells for every document how much of it stands in the benchmark items.

    Words are compared in lower case (A-Z). Returns doc_id, n_words, n_hit (words inside any exact match),
    items (sorted ids of the matching items) and contaminated: at least a twentieth of the words are hit.
    Other columns are left out. Null and empty texts have no words and are never contaminated; null and
    empty items match nothing. Items that share an id count as one; items without an id add to n_hit alone.
    An empty table gives an empty result, and an empty benchmark finds nothing. The index is stored in the
    shared folder of the session.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "phrase-index")
    build_index(docs).write.option("compression", "zstd").parquet(path)
    found = find(spark.read.schema(SEGMENTS).parquet(path), items, window)
    ordered = F.array_sort("matches")
    union = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("to")),
        lambda a, m: F.struct(
            (a["hit"] + F.greatest(F.lit(0), m["first"] + m["length"] - F.greatest(a["to"], m["first"]))).alias("hit"),
            F.greatest(a["to"], m["first"] + m["length"]).alias("to"),
        ),
        lambda a: a["hit"].cast("long"),
    )
    items_found = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", union.alias("n_hit"), items_found.alias("items")).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")
    )


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words and benchmark items found in every document, by 13-word phrases."""
    found = contamination(corpus.table(spark, tables, "documents"), corpus.table(spark, tables, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")

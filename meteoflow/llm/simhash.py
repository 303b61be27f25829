"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in few bits have nearly equal population counts, in the whole and in each quarter.
Tiles therefore hold fingerprints with the same four counts, and only tiles whose counts differ by no more
than the radius in sum are compared, with exclusive-or and bit counts over whole tiles at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import corpus
from meteoflow.llm.components import components

TILE = 1024
QUARTERS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the XXH64 (seed 42) of word shingles, as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    hashes = [xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), dtype=np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and SimHash (as a signed 64-bit integer) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, print long")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs fingerprints, which come in order of their counts, into tiles of equal counts."""

    def packed(key: int, rows: list[np.ndarray]) -> pa.RecordBatch:
        prints, ids = (np.concatenate(x) for x in zip(*rows, strict=True))
        cuts = range(0, len(ids), TILE)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([key] * len(cuts), pa.int32()),
                pa.array([int(ids[i]) for i in cuts], pa.int64()),
                pa.array([prints[i : i + TILE].tobytes() for i in cuts], pa.binary()),
                pa.array([ids[i : i + TILE].tobytes() for i in cuts], pa.binary()),
            ],
            names=["counts", "tile", "prints", "ids"],
        )

    key, rows = None, []
    for batch in batches:
        counts, prints, ids = (batch.column(c).to_numpy() for c in ("counts", "print", "doc_id"))
        edges = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), len(counts)]
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            if lo == hi:
                continue
            if rows and (counts[lo] != key or sum(len(r[1]) for r in rows) >= TILE):
                yield packed(key, rows)
                rows = []
            key = counts[lo]
            rows.append((prints[lo:hi], ids[lo:hi]))
    if rows:
        yield packed(key, rows)


def spanning_links(size: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same nodes as the links (a, b) do."""
    label = np.arange(size)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(label, before):
            nodes = np.flatnonzero(label != np.arange(size))
            return nodes, label[nodes]


def _compare(distance: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right = (np.frombuffer(row[k], dtype=np.uint64) for k in ("prints", "other_prints"))
                near = np.bitwise_count(left[:, None] ^ right[None, :]) <= distance
                a, b = np.nonzero(near)
                ids = np.concatenate([np.frombuffer(row[k], dtype=np.int64) for k in ("ids", "other_ids")])
                a, b = spanning_links(len(ids), a, b + len(left))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return scan


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within `distance` bits. `prints` holds doc_id and print, each print once."""
    step = 32
    quarter = [F.bit_count(F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(QUARTERS)]
    counts = sum((q * step**i for i, q in enumerate(quarter)), F.lit(0)).cast("int")
    tiles = prints.withColumn("counts", counts).repartition("counts").sortWithinPartitions("counts").select("counts", "print", "doc_id")
    tiles = tiles.mapInArrow(_tiles, "counts int, tile long, prints binary, ids binary").checkpoint()
    near = [sum(d * step**i for i, d in enumerate(ds)) for ds in product(range(-distance, distance + 1), repeat=QUARTERS) if sum(map(abs, ds)) <= distance]
    # Of two tiles, the one with the smaller counts visits the other; equal counts go by tile.
    others = tiles.select(
        F.explode(F.array(*[F.col("counts") - F.lit(n) for n in near if n >= 0])).alias("at"),
        F.col("counts").alias("other_counts"), F.col("tile").alias("other_tile"), F.col("prints").alias("other_prints"), F.col("ids").alias("other_ids"),
    )
    pairs = tiles.join(others, F.col("counts") == F.col("at")).where("counts < other_counts or tile <= other_tile")
    return pairs.select("prints", "ids", "other_prints", "other_ids").mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups documents whose fingerprints differ in `distance` bits or fewer, directly or through others.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that links reach. Other columns are left out. Texts are compared in lower case (A-Z only) by shingles of
    `shingle` words; a shorter text is one shingle. Null and empty texts have fingerprint zero and link like
    any other. Equal fingerprints are compared once, so a large group of copies costs one comparison. A row
    without a doc_id keeps a null component_id and links nothing. An empty table gives an empty result.
    """
    found = fingerprints(docs, shingle).checkpoint()
    heads = found.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    joined = components(links(heads, distance)).withColumnRenamed("node", "doc_id")
    heads = heads.join(joined, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(heads, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def simhash_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(corpus.table(spark, tables, "documents"), shingle=3, distance=2)

"""Passages that stand in more than one place: the steps that substring and suffix deduplication share.

`runs` lists, for every text, runs of windows under their anchors. Equal windows have equal anchors, so
only runs that share an anchor need comparing, and most anchors stand in one place only. Each map batch
first settles the copies it can see itself: of equal runs, one goes on to the shuffle. A passage that
stands in a third of all documents therefore reaches its reducer once a batch, not once a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm import buffers

#: Texts that a worker takes up at a time.
PART_ROWS = 2500
#: Bits of an anchor. Two anchors that agree by chance only cause a comparison, so few bits do, and fewer are shuffled.
ANCHOR_BITS = np.uint64(2**40 - 1)

RUNS = "doc_id long, first int, count int, anchor long, span long, known boolean"

#: Turns a slice of texts into (rolling hash of its units, index of each text's first unit).
Units = Callable[[np.ndarray, np.ndarray], tuple[buffers.RollingHash, np.ndarray]]


def word_units(data: np.ndarray, bounds: np.ndarray) -> tuple[buffers.RollingHash, np.ndarray]:
    """Words between ASCII white space."""
    starts, ends, words = buffers.word_bounds(data, bounds, buffers.byte_class(buffers.SPACE_BYTES, inverted=True))
    return buffers.RollingHash(buffers.word_codes(data, starts, ends)), words


def byte_units(data: np.ndarray, bounds: np.ndarray) -> tuple[buffers.RollingHash, np.ndarray]:
    """Single bytes."""
    return buffers.RollingHash(buffers.byte_codes(data)), bounds


def seen_before(keys: np.ndarray, docs: np.ndarray, across: bool) -> np.ndarray:
    """Marks entries whose key stands earlier in the same arrays, which are in order of place.

    across: only an earlier entry of a smaller doc_id counts.
    """
    order = np.argsort(keys, kind="stable")
    head = np.ones(len(keys), dtype=bool)
    head[1:] = keys[order][1:] != keys[order][:-1]
    heads = np.flatnonzero(head)[np.cumsum(head) - 1]
    out = np.zeros(len(keys), dtype=bool)
    out[order] = docs[order] > docs[order][heads] if across else ~head
    return out


def as_rows(columns: dict[str, np.ndarray], known: np.ndarray, across: bool) -> pa.RecordBatch:
    """Runs as a batch, with copies inside the batch settled.

    Settled runs that follow each other become one. They get anchors of their own, which spreads them.
    """
    order = np.lexsort((columns["first"], columns["doc_id"]))
    columns, known = {k: v[order] for k, v in columns.items()}, known[order]
    place = buffers.mixed(columns["doc_id"].astype(np.uint64) * np.uint64(2**20 + 7) + columns["first"].astype(np.uint64))
    keys = np.where(known, place, buffers.mixed(columns["anchor"] + np.uint64(3) * columns["span"]))
    known = known | seen_before(keys, columns["doc_id"], across)
    columns["anchor"] = np.where(known, place, columns["anchor"]) & ANCHOR_BITS
    if len(known):
        doc, ends = columns["doc_id"], columns["first"] + columns["count"]
        heads = np.flatnonzero(np.append(True, ~(known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (columns["first"][1:] == ends[:-1]))))
        count = np.add.reduceat(columns["count"], heads)
        columns, known = {k: v[heads] for k, v in columns.items()} | {"count": count}, known[heads]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(columns["doc_id"], pa.int64()),
            pa.array(columns["first"].astype(np.int32)),
            pa.array(columns["count"].astype(np.int32)),
            pa.array(columns["anchor"].view(np.int64)),
            pa.array(np.where(known, np.uint64(0), columns["span"]).view(np.int64)),
            pa.array(known),
        ],
        names=["doc_id", "first", "count", "anchor", "span", "known"],
    )


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a worker holds at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
            pa.default_memory_pool().release_unused()


def runs(texts: DataFrame, units: Units, window: int, gram: int, across: bool) -> DataFrame:
    """Every text's runs of windows; `known` marks those that stand earlier in the same batch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, bounds = buffers.text_buffer(batch.column("text"))
            parts = []
            for lo, hi in buffers.slices(bounds):
                rolling, at = units(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
                part = buffers.anchored_runs(rolling, at, window, gram)
                part["doc_id"] = ids[lo + part["text"]]
                part["first"] = part["first"] - at[part.pop("text")]
                parts.append(part)
            if parts:
                columns = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
                yield as_rows(columns, np.zeros(len(columns["first"]), dtype=bool), across)

    return texts.mapInArrow(scan, RUNS)


def copies(found: DataFrame, across: bool) -> DataFrame:
    """Marks runs that stand earlier in another batch, and drops those whose anchor stands in one place alone.

    What is left unmarked is the first copy of its span under an anchor that has other spans too: parts of
    it may still stand earlier. `crowd` is the number of runs under the anchor. Marked runs need neither
    and have zeros there, which take no room in a shuffle.
    """
    anchor, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "span").orderBy("doc_id", "first")
    earlier = F.first("doc_id").over(same) < F.col("doc_id") if across else F.row_number().over(same) > 1
    return (
        found.withColumn("earlier", earlier)
        .withColumn("crowd", F.count("*").over(anchor))
        .withColumn("several", F.min("span").over(anchor) != F.max("span").over(anchor))
        .where("known or earlier or several")
        .withColumn("known", F.col("known") | F.col("earlier"))
        .select("doc_id", "first", "count", *(F.when(F.col("known"), 0).otherwise(F.col(c)).alias(c) for c in ("anchor", "crowd")), "known")
    )


def with_lists(texts: DataFrame, rows: DataFrame, fields: list[str], name: str = "found") -> DataFrame:
    """Each text with the rows of its doc_id as one list `name`, null where it has none. A list is as long as its text at most.

    The rows are dealt out before they are gathered: as lists of one or two entries they would take three times the space.
    """
    lists = rows.select("doc_id", *fields).repartition("doc_id").groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias(name))
    return texts.join(lists.hint("shuffle_hash"), "doc_id", "left").select(*texts.columns, name)


def listed(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row number of every list entry, and the entries' fields."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = column.flatten()
    fields = {f.name: entries.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(entries.type)}
    return np.repeat(np.arange(len(sizes)), sizes), fields


def covered(size: int, first: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Marks the units of a text of `size` that lie in the windows of the given runs."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, np.minimum(first, size), 1)
    np.add.at(steps, np.minimum(first + count - 1 + window, size), -1)
    return np.cumsum(steps[:-1]) > 0


def expanded(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the given runs: the run's number and the window's start."""
    run = np.repeat(np.arange(len(first)), count)
    offsets = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    return run, first[run] + offsets

"""Removal of word passages that other documents hold already, by level-wise doubling of window lengths.

The first level looks for repeats among windows of half the wanted length. Only windows around a repeated
half are extended to twice that length and compared again; the rest of the corpus drops out. At half
length, one window in each neighbourhood (its anchor) stands for the others, so the first level moves a
fifteenth of the words' positions instead of all. The last level compares every surviving window.
Hashes are compared in pairs of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import buffers, corpus, repeats


def _extend(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.in_parts(batches):
            row, run = repeats.listed(batch.column("found"))
            if not len(row):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, bounds = buffers.text_buffer(batch.column("text"))
            first, count, anchor, known = run["first"].astype(np.int64), run["count"], run["anchor"].view(np.uint64), run["known"].astype(bool)
            parts = [(row[known], first[known], count[known], anchor[known], np.zeros(known.sum(), np.uint64), known[known])]
            for lo, hi in buffers.slices(bounds):
                open_ = np.flatnonzero(~known[slice(*np.searchsorted(row, [lo, hi]))]) + np.searchsorted(row, lo)
                if len(open_):
                    rolling, at = repeats.word_units(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
                    which, start = repeats.expanded(first[open_], count[open_])
                    which = open_[which]
                    absolute = start + at[row[which] - lo]
                    parts.append((row[which], start, np.ones(len(which), np.int32), anchor[which], rolling.of(absolute, absolute + window), np.zeros(len(which), dtype=bool)))
            texts, first, count, anchor, span, known = map(np.concatenate, zip(*parts, strict=True))
            yield repeats.as_rows({"doc_id": ids[texts], "first": first, "count": count, "anchor": anchor, "span": span}, known, across=True)

    return scan


def _cut(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.in_parts(batches):
            row, run = repeats.listed(batch.column("found"))
            edges = np.searchsorted(row, np.arange(len(batch) + 1))
            kept, words, removed = [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                removed.append(0)
                if edges[i] < edges[i + 1]:
                    part = slice(edges[i], edges[i + 1])
                    gone = repeats.covered(len(own), run["first"][part], run["count"][part], window)
                    removed[-1] = int(gone.sum())
                    own = [w for w, g in zip(own, gone.tolist(), strict=True) if not g]
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return scan


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cuts every word that lies in a passage of `window` words which also starts in a document of a smaller doc_id.

    Words are runs of characters between ASCII white space, compared unchanged. Returns one row per input
    row: doc_id, text (kept words joined by one space), n_words and n_removed. Other columns are left out,
    whatever their names. Passages are judged on the input, so of several copies the one with the smallest
    doc_id stays whole. Repeats inside one document stay, as do all texts shorter than the window. A null
    text counts as empty. Rows without a doc_id keep all their words and remove none elsewhere. Rows that
    share a doc_id never remove each other's words. An empty table gives an empty result.
    """
    if window < 2:
        raise ValueError("window must be at least two words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    half = repeats.copies(repeats.runs(texts, repeats.word_units, window, (window + 1) // 2, across=True), across=True)
    candidates = repeats.with_lists(texts, half, ["first", "count", "anchor", "known"])
    full = repeats.copies(candidates.mapInArrow(_extend(window), repeats.RUNS), across=True).where("known")
    return repeats.with_lists(texts, full, ["first", "count"]).mapInArrow(_cut(window), "doc_id long, text string, n_words long, n_removed long")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The documents without 50-word passages of earlier documents, as counts and a digest of the kept words."""
    out = remove_repeated_passages(corpus.table(spark, tables, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

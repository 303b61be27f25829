"""Whitening of embeddings: principal components of a distributed covariance, refined beyond single precision.

Entries are first made whole numbers, so sums over any number of vectors are exact and equal vectors can be
counted once. Tasks add up centred products, one matrix each; only a matrix of the vectors' dimension reaches
the driver. There, eigenvectors in single precision are corrected by matrix multiplications in double
precision (Ogita and Aishima's iteration). Eigenvalues too close for a correction are separated by a smaller
eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import corpus

#: Whole steps to which an entry of 1 is scaled.
SCALE = 256
#: Largest step; entries beyond it would make sums inexact and count as not finite.
LARGEST = 2.0**40
#: Vectors that a task multiplies at a time.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors share: their number, sums per dimension, and leading components."""

    size: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    error: float = 0.0

    @property
    def projection(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def steps(column: pa.Array, length: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scaled whole entries of the vectors of `length` finite entries; other rows are left out."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(entries * scale)
        usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], length: int, kind: type) -> np.ndarray:
    """Sum of `part` over all vectors, a matrix: tasks add up their own, then the lines of all tasks meet by number."""
    dtype = np.dtype(kind)

    def lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], names=["line", "sums"])

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            column = batch.column("steps")
            for at in range(0, len(column), BLOCK):
                own = part(np.frombuffer(b"".join(column.slice(at, BLOCK).to_pylist()), np.int64).reshape(-1, length))
                total = own if total is None else total + own
        if total is not None:
            yield lines(dict(enumerate(total)))

    def all_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column("line").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[line] = total.get(line, 0) + np.frombuffer(sums, dtype)
        if total:
            yield lines(total)

    schema = "line int, sums binary"
    found = rows.mapInArrow(one_task, schema).repartition("line").mapInArrow(all_tasks, schema).toArrow().sort_by("line")
    return np.array([np.frombuffer(s, dtype) for s in found.column("sums").to_pylist()])


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: (eigenvalues, vectors, distance below which eigenvalues count as clustered)."""
    rest = np.eye(len(matrix)) - vectors.T @ vectors
    product = vectors.T @ (matrix @ vectors)
    values = np.diag(product) / (1 - np.diag(rest))
    near = 2 * (np.linalg.norm(product - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(rest))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > near
    change = np.where(apart, (product + values[None, :] * rest) / np.where(apart, gaps, 1), rest / 2)
    return values, vectors + vectors @ change, near


def eigen(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix to double precision.

    Starts from single precision. A correction doubles the right digits of all well separated vectors. Vectors
    of a cluster are turned among themselves by the eigenvectors of the cluster's own small matrix, shifted to
    its middle, where their differences show in single precision; then corrections go on.
    """
    size = np.abs(matrix).max() if matrix.size else 0.0
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / size
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    for _ in range(rounds):
        values, better, near = refined(matrix, vectors)
        order = np.argsort(-values, kind="stable")
        values, better = values[order], better[:, order]
        for own in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > near) + 1):
            if len(own) > 1:
                basis = better[:, own]
                middle = values[own].mean()
                small = basis.T @ (matrix @ basis - middle * basis)
                spread = np.abs(small).max()
                if spread > 0:
                    better[:, own] = basis @ np.linalg.eigh(((small + small.T) / (2 * spread)).astype(np.float32))[1][:, ::-1].astype(np.float64)
        done = np.linalg.norm(better - vectors[:, order]) < 1e-14 * len(matrix)
        vectors = better
        if done:
            break
    values, vectors, _ = refined(matrix, vectors)
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def fit(vectors: DataFrame, length: int, components: int, scale: int = SCALE) -> Whitening | None:
    """Sums, covariance and leading components over each distinct vector once; None without usable vectors."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in steps(batch.column("embedding"), length, scale)[1]], pa.binary())], names=["steps"])

    distinct = vectors.select("embedding").mapInArrow(scaled, "steps binary").distinct().checkpoint()
    totals = _added(distinct, lambda x: np.array([np.append(x.sum(axis=0), len(x))]), length, np.int64)
    if not len(totals):
        return None
    sums, size = totals[0, :-1], int(totals[0, -1])
    mean = sums / size

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _added(distinct, products, length, np.float64) / size
    values, axes = eigen((covariance + covariance.T) / 2)
    trace = float(np.trace(covariance))
    # A component without spread cannot be scaled to unit variance.
    usable = int(np.count_nonzero(values[:components] > 1e-12 * max(trace, 1e-300)))
    found = Whitening(size, sums, values[:usable], axes[:, :usable], trace)
    if not usable:
        return found

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([(x - mean) @ found.projection, np.ones(len(x))])
        return white.T @ white

    second = _added(distinct, moments, length, np.float64) / size
    spread = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    return Whitening(size, sums, found.values, found.vectors, trace, float(np.abs(spread - np.eye(usable)).max()))


def deviations(x: np.ndarray, size: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared distance of each `size` * x to `sums`; None where it passes 63 bits.

    Whole-number arithmetic is right modulo 2**64 even when steps overflow, so a result is exact if it is known to fit.
    """
    about = ((size * x.astype(np.float64) - sums) ** 2).sum(axis=1)
    with np.errstate(over="ignore"):
        exact = ((np.int64(size) * x - sums) ** 2).sum(axis=1)
    return [int(e) if a < 2.0**62 else None for e, a in zip(exact, about, strict=True)]


def whiten(vectors: DataFrame, components: int = 4, scale: int = SCALE) -> tuple[DataFrame, Whitening | None]:
    """Projects vectors on their leading principal components, each scaled to unit variance.

    Takes vec_id and embedding; other columns are left out. Returns the rows and the fitted whitening (None
    if no vector is usable). Rows: vec_id, deviation (exact squared distance of n times the vector's steps to
    their sum, null past 63 bits) and whitened, an array of up to `components` numbers. Entries count in
    steps of 1 / `scale`, rounded down. Left out are vectors that are null, empty or hold null, non-finite or
    huge entries (2**40 steps), and vectors of another length than most; of equally common lengths the
    shortest counts. Components without variance are left out, so equal vectors alone give empty arrays.
    The fit counts equal vectors once; the result has every row, repeated ones and those with a null vec_id
    included. An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    usual = sizes.orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 0
    found = fit(vectors, length, components, scale) if usual else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = steps(batch.column("embedding"), length, scale)
            if found is None or not len(rows):
                continue
            white = (x - found.sums / found.size) @ found.projection
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(deviations(x, found.size, found.sums), pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "whitened"],
            )

    return vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), found


def embedding_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on their four leading whitened components, one row per vector and component."""
    rows, found = whiten(corpus.table(spark, tables, "embeddings"), components=4)
    shares = [float(v / found.trace) for v in found.values] if found else []
    explained = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.size if found else 0).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), explained.alias("explained"), F.lit(found.error if found else 0.0).alias("identity_error"),
    )

"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products within them, one vector kept per group.

A vector lives in the cell of its nearest centroid and also visits every cell whose centroid is nearly as
near, so close neighbours meet although a border runs between them. Cells are cut into blocks of bounded
size; pairs of blocks are compared by matrix products in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import corpus
from meteoflow.llm.components import components
from meteoflow.llm.simhash import spanning_links

BLOCK = 512
#: Cosine to a centroid by which a cell may trail the nearest one and still be visited.
MARGIN = 0.2

HOMES = "label long, cell int, home int, vec_id long, visits binary, vector binary"


def unit_rows(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers of usable vectors and the vectors at unit length; null, zero and non-finite ones are left out."""
    rows, vectors = [], []
    for i, value in enumerate(column):
        if value.is_valid and len(value.values):
            own = value.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            size = np.abs(own).max() if np.isfinite(own).all() else 0.0
            if size > 0:
                own = own / size
                rows.append(i)
                vectors.append(own / np.sqrt(own @ own))
    return np.array(rows, dtype=np.int64), vectors


def spherical_kmeans(points: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit vectors."""
    centroids = points[np.random.default_rng(11).permutation(len(points))[:cells]].copy()
    for _ in range(rounds):
        home = np.argmax(points @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, points)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centroids)
    return centroids


def _assign(centroids: np.ndarray):
    """A row for every cell that a vector visits. Vectors of another length than the centroids share a cell by length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = unit_rows(batch.column("embedding"))
            out: dict[str, list] = {k: [] for k in ("row", "cell", "home", "visits", "vector")}
            usual = [i for i, v in enumerate(vectors) if v.shape == centroids.shape[1:]]
            near = np.stack([vectors[i] for i in usual]) @ centroids.T if usual else np.zeros((0, max(1, len(centroids))))
            visited = near >= near.max(axis=1, keepdims=True) - MARGIN
            homes, place = near.argmax(axis=1), {i: k for k, i in enumerate(usual)}
            for i, vector in enumerate(vectors):
                cells, home, bits = [-len(vector)], -len(vector), b""
                if i in place:
                    own = visited[place[i]]
                    cells, home, bits = np.flatnonzero(own).tolist(), int(homes[place[i]]), np.packbits(own).tobytes()
                for cell in cells:
                    for k, v in zip(out, (rows[i], cell, home, bits, vector.tobytes()), strict=True):
                        out[k].append(v)
            at = pa.array(out["row"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").take(at), pa.array(out["cell"], pa.int32()), pa.array(out["home"], pa.int32()), batch.column("vec_id").take(at), pa.array(out["visits"], pa.binary()), pa.array(out["vector"], pa.binary())],
                names=["label", "cell", "home", "vec_id", "visits", "vector"],
            )

    return scan


BLOCKS = "label long, cell int, block long, homes binary, ids binary, visits binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows, which come in order of label and cell, into blocks."""

    def packed(key: tuple[int, int], rows: list[dict]) -> pa.RecordBatch:
        ids, homes = np.array([r["vec_id"] for r in rows], np.int64), np.array([r["home"] for r in rows], np.int32)
        return pa.RecordBatch.from_pylist(
            [{"label": key[0], "cell": key[1], "block": int(ids[0]), "homes": homes.tobytes(), "ids": ids.tobytes(), "visits": b"".join(r["visits"] for r in rows), "vectors": b"".join(r["vector"] for r in rows)}],
            pa.schema([("label", pa.int64()), ("cell", pa.int32()), ("block", pa.int64()), ("homes", pa.binary()), ("ids", pa.binary()), ("visits", pa.binary()), ("vectors", pa.binary())]),
        )

    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            own = (row["label"], row["cell"])
            if rows and (own != key or len(rows) == BLOCK):
                yield packed(key, rows)
                rows = []
            key = own
            rows.append(row)
    if rows:
        yield packed(key, rows)


def _compare(threshold: float):
    def unpack(row: dict, side: str) -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(row[side + "ids"], np.int64)
        visits = np.unpackbits(np.frombuffer(row[side + "visits"], np.uint8).reshape(len(ids), -1), axis=1)
        return ids, np.frombuffer(row[side + "homes"], np.int32), visits, np.frombuffer(row[side + "vectors"], np.float64).reshape(len(ids), -1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, homes, visits, vectors = unpack(row, "")
            other_ids, other_homes, other_visits, other_vectors = unpack(row, "other_")
            a, b = np.nonzero(vectors @ other_vectors.T >= threshold)
            if row["block"] == row["other_block"]:
                a, b = a[a < b], b[a < b]
            # Each pair counts in one cell: a home of one of the two that both visit, the smallest if there are two.
            cell, one, two = row["cell"], homes[a], other_homes[b]
            if cell >= 0 and len(a):
                meet_one, meet_two = other_visits[b, one] == 1, visits[a, two] == 1
                first = np.minimum(np.where(meet_one, one, 1 << 30), np.where(meet_two, two, 1 << 30))
                a, b = a[first == cell], b[first == cell]
            both = np.concatenate([ids, other_ids])
            counts = np.bincount(np.concatenate([a, b + len(ids)]), minlength=len(both))
            linked = np.flatnonzero(counts)
            c, d = spanning_links(len(both), a, b + len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([both[linked], both[c]])), pa.array(np.concatenate([both[linked], both[d]])), pa.array(np.concatenate([counts[linked], np.zeros(len(c), np.int64)]))],
                names=["a", "b", "links"],
            )

    return scan


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, sample: int = 8192) -> DataFrame:
    """Links vectors of the same label whose cosine is at least `threshold`, and keeps one vector of each group.

    Takes vec_id, embedding and label; other columns are left out. Returns one row per vector: vec_id,
    n_links (vectors linked directly), component_id (smallest vec_id that links reach) and kept. Vectors that
    are null, empty, zero or hold a null or non-finite number, and those without a label, link with nothing;
    so do vectors of different lengths. vec_id must be unique and not null. An empty table gives an empty
    result. Centroids are fitted on up to `sample` vectors, chosen by a hash of vec_id; all vectors are
    assigned and compared. Every link returned is exact. A link can only be missed if both vectors trail by
    more than MARGIN at the other's home cell.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    total = vectors.count()
    chosen = vectors.where("embedding is not null").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    points = unit_rows(chosen.column("embedding").combine_chunks())[1]
    sizes = [len(p) for p in points]
    usual = max(set(sizes), key=sizes.count) if sizes else 0
    points = np.array([p for p in points if len(p) == usual]).reshape(len(points) and -1, usual)
    cells = min(1024, max(1, int(total**0.5 / 4)), max(1, len(points) // 8))
    centroids = spherical_kmeans(points, cells) if len(points) else np.zeros((0, usual))
    homes = vectors.where("label is not null").mapInArrow(_assign(centroids), HOMES)
    blocks = homes.repartition("label", "cell").sortWithinPartitions("label", "cell").mapInArrow(_pack, BLOCKS).checkpoint()
    others = blocks.select("label", "cell", *[F.col(c).alias("other_" + c) for c in ("block", "homes", "ids", "visits", "vectors")])
    pairs = blocks.join(others, ["label", "cell"]).where("block <= other_block")
    found = pairs.mapInArrow(_compare(threshold), "a long, b long, links long").checkpoint()
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    groups = components(found.select("a", "b")).select(F.col("node").alias("vec_id"), "component")
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by cosine 0.93 and above within a label."""
    return near_duplicates(corpus.table(spark, tables, "embeddings"), threshold=0.93)

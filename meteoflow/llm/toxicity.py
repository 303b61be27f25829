"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicon voters (a word, or the start of a word, that labelled toxic texts
use more often) and pattern voters (shouting, exclamation marks, masked letters). A generative model of
their votes estimates how often each voter fires on toxic and on clean texts and which voters repeat each
other. Its posterior labels then train a linear classifier over word counts, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import buffers, corpus

BUCKETS = 1 << 18
#: Bytes of a word's start that count as its stem.
STEM = 5
#: Pattern voters, as features after the hashed ones.
PATTERNS = ("shouting", "exclamation", "masked letters")
#: Features that a text shows directly; as many again say that it shows one at least REPEATED times.
WIDTH = BUCKETS + len(PATTERNS)
REPEATED = 3
VOTERS = 96
FEATURES = 1024
#: Penalty on the classifier's squared weights.
RIDGE = 0.3

_LOWER = buffers.lower_ascii()
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word, every longer word's stem and every pattern that holds."""
    lower = _LOWER[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1  # accented capitals
    lower[latin] += 0x20
    starts, ends, words = buffers.word_bounds(lower, bounds, _LETTERS)
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    rolling = buffers.RollingHash(buffers.byte_codes(lower))
    word = rolling.of(starts, ends) % np.uint64(BUCKETS)
    longer = ends - starts > STEM
    stem = (rolling.of(starts[longer], starts[longer] + STEM) + np.uint64(1)) % np.uint64(BUCKETS)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

    capitals, letters = per_text((data >= 65) & (data < 91)), per_text((lower >= 97) & (lower < 123))
    holds = (2 * capitals > np.maximum(letters, 8), per_text(data == 0x21) > 2, per_text(data == 0x2A) > 2)
    found = [np.flatnonzero(h) for h in holds]
    return (
        np.concatenate([text, text[longer], *found]),
        np.concatenate([word, stem, *[np.full(len(f), BUCKETS + i) for i, f in enumerate(found)]]).astype(np.int64),
    )


def counted(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs with the logarithm of one plus their count, and the repeated ones again as features of their own."""
    pairs, counts = np.unique(text * (2 * WIDTH) + feature, return_counts=True)
    again = pairs[counts >= REPEATED] + WIDTH
    pairs, values = np.concatenate([pairs, again]), np.concatenate([np.log1p(counts), np.ones(len(again))])
    order = np.argsort(pairs, kind="stable")
    return pairs[order] // (2 * WIDTH), pairs[order] % (2 * WIDTH), values[order]


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the positive class for every row of votes (rows by voters, 0 or 1).

    Expectation maximisation over each voter's firing rates in both classes. Voters that still agree once
    the class is known share their weight, so ten spellings of one hint do not count as ten hints. `given` is
    the chance of the positive class by a row's own label: one more voter, of known reliability, that keeps
    the classes from drifting to some other split of the texts.
    """
    posterior, known = given.astype(float), np.log(given / (1 - given))
    for _ in range(rounds):
        on = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        off = ((1 - posterior) @ votes + 0.1 * votes.mean(axis=0)) / ((1 - posterior).sum() + 1)
        on, off = np.clip(on, 1e-4, 1 - 1e-4), np.clip(off, 1e-4, 1 - 1e-4)
        rest = votes - posterior[:, None] * on - (1 - posterior)[:, None] * off
        spread = rest.T @ rest
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        correlation = np.clip(spread / scale[:, None] / scale[None, :], 0, 1)
        weight = 1 / np.where(correlation > 0.1, correlation, 0).sum(axis=1).clip(1)
        odds = known + votes @ (weight * np.log(on / off)) + (1 - votes) @ (weight * np.log((1 - on) / (1 - off)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


@dataclass
class ToxicityModel:
    """Weights of the linear classifier by feature, and its intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        text, feature = features(data, bounds)
        used = (self.weights[feature] != 0) | (self.weights[feature + WIDTH] != 0)
        rows, columns, values = counted(text[used], feature[used])
        odds = self.intercept + np.bincount(rows, self.weights[columns] * values, minlength=len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Trains from counted features of labelled texts."""
    weights = np.zeros(2 * WIDTH)
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(weights, 5.0 if share == 1 else -5.0)
    toxic = np.bincount(columns, labels[rows], minlength=len(weights))
    every = np.bincount(columns, minlength=len(weights))
    clean, positive = every - toxic, labels.sum()
    lift = toxic / positive - clean / (len(labels) - positive)
    strength = np.where(toxic >= 3, lift / np.sqrt(every / len(labels) + 1e-3), 0)
    order = np.argsort(-np.abs(strength), kind="stable")
    voters = np.union1d(order[(strength > 0)[order]][:VOTERS], np.arange(BUCKETS, WIDTH))
    used = order[np.abs(strength[order]) > 0][:FEATURES]

    def dense(chosen: np.ndarray) -> np.ndarray:
        place = np.full(len(weights), -1)
        place[chosen] = np.arange(len(chosen))
        own = place[columns] >= 0
        out = np.zeros((len(labels), len(chosen)))
        out[rows[own], place[columns[own]]] = values[own]
        return out

    target = label_model((dense(voters) > 0).astype(float), np.where(labels == 1, 0.95, 0.05))
    x = np.column_stack([dense(used), np.ones(len(labels))])
    beta, ridge = np.zeros(len(used) + 1), np.append(np.full(len(used), RIDGE), 1e-3)
    for _ in range(12):  # Newton steps on the ridge-penalised likelihood, which has one optimum
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * np.maximum(chance * (1 - chance), 1e-5)[:, None]).T @ x
        change = np.linalg.solve(curve + np.diag(ridge), x.T @ (target - chance) - ridge * beta)
        beta += change
        if np.abs(change).max() < 1e-4:
            break
    beta, bias = beta[:-1], beta[-1]
    weights[used] = beta
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> ToxicityModel:
    """Fits the model on at most `sample` labelled rows (doc_id, toxic), chosen by a hash of doc_id.

    Rows with a null doc_id or label are left out. Only the chosen rows' counted features reach the driver.
    """
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = chosen.where("toxic in (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = buffers.text_buffer(batch.column("text"))
            for lo, hi in buffers.slices(bounds):
                rows, columns, values = counted(*features(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]))
                edges = np.searchsorted(rows, np.arange(hi - lo + 1)).tolist()
                packed = [(columns[a:b].astype(np.int32).tobytes(), values[a:b].astype(np.float16).tobytes()) for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(lo, hi - lo), pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())], names=["toxic", "columns", "values"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(scan, "toxic int, columns binary, values binary").toArrow()
    packed = found.column("columns").to_pylist()
    rows = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
    columns, values = np.frombuffer(b"".join(packed), np.int32), np.frombuffer(b"".join(found.column("values").to_pylist()), np.float16)
    return fit(rows, columns.astype(np.int64), values.astype(float), found.column("toxic").to_numpy().astype(float))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every row; null and empty texts get the score of a text without words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = buffers.text_buffer(batch.column("text"))
            found = [model.score(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]) for lo, hi in buffers.slices(bounds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found or [np.zeros(0)]))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, "doc_id long, score double")


def held_out() -> F.Column:
    """A fifth of all documents, by doc_id, whose labels are never learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores below 0.5. Labels of the held-out fifth are not used."""
    model = train(docs, labels.where(~held_out()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = buffers.text_buffer(batch.column("text"))
            found = [model.score(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]) for lo, hi in buffers.slices(bounds)]
            yield batch.filter(pa.array(np.concatenate(found or [np.zeros(0)]) < 0.5))

    return docs.mapInArrow(scan, docs.schema)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document with a model learnt from the labels outside the held-out fifth.

    Returns one row per input row: doc_id, held_out, score and predicted (1 from a score of 0.5). Only texts
    are scored; other columns are left out. Without usable labels of both classes every text gets the same
    score, on the side of the one class there is, or clean. A null doc_id is scored and has a null held_out.
    An empty table gives an empty result.
    """
    found = score(docs, train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity(corpus.table(spark, tables, "documents"), corpus.table(spark, tables, "labels"))

"""Document fingerprints by order min-hash, which tell edits apart that keep the words but move them.

Every piece of PIECE bytes of a text is numbered by how often it stood before. Each of the fingerprint's
places orders the numbered pieces by a hash of its own, selects the least ones, puts them back in text order
and hashes that tuple. Two texts share a place only if they share the selected pieces and their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm import buffers, corpus

#: Bytes of a text piece.
PIECE = 8
#: Places of a fingerprint.
PLACES = 32
#: Pieces whose order a place remembers.
TUPLE = 2
#: Pieces that are ranked for all places at a time; their ranks fit a processor's cache.
BLOCK = 1 << 12

_RANKS = np.empty(PLACES * BLOCK, dtype=np.uint32)
_FACTORS = np.random.default_rng(29).integers(1, 2**32, PLACES, dtype=np.uint32) | np.uint32(1)


def numbered(pieces: np.ndarray) -> np.ndarray:
    """How many equal entries stand before each entry."""
    bits = np.uint64(len(pieces).bit_length())
    # Hash and place in one number, so that a plain sort brings equal pieces together in text order.
    packed = np.sort((pieces >> bits << bits) | np.arange(len(pieces), dtype=np.uint64))
    at = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = packed[1:] >> bits != packed[:-1] >> bits
    heads = np.flatnonzero(new)
    out = np.empty(len(at), dtype=np.uint64)
    out[at] = np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))
    return out


def fingerprint(text: bytes) -> np.ndarray:
    """PLACES numbers of 16 bits. A text shorter than a piece is one piece; the empty text has zeros."""
    if not text:
        return np.zeros(PLACES, dtype=np.uint16)
    rolling = buffers.RollingHash(buffers.byte_codes(np.frombuffer(text, np.uint8)))
    pieces = rolling.every(min(PIECE, len(text)))
    keys = (buffers.mixed(pieces + numbered(pieces) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    least, lines = np.zeros((PLACES, 0), dtype=np.uint64), np.arange(PLACES)
    for start in range(0, len(keys), BLOCK):
        own = keys[start : start + BLOCK]
        ranks, found = np.multiply(own, _FACTORS[:, None], out=_RANKS[: PLACES * len(own)].reshape(PLACES, -1)), []
        for _ in range(min(TUPLE, ranks.shape[1])):
            at = ranks.argmin(axis=1)
            found.append((ranks[lines, at].astype(np.uint64) << np.uint64(32)) | (start + at).astype(np.uint64))
            ranks[lines, at] = 2**32 - 1
        least = np.sort(np.column_stack([least, *found]), axis=1)[:, :TUPLE]
    chosen = pieces[np.sort((least & np.uint64(2**32 - 1)).astype(np.int64), axis=1)]
    out = np.zeros(PLACES, dtype=np.uint64)
    for column in chosen.T:
        out = buffers.mixed(out * np.uint64(31) + column)
    return (out >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal places, 0 to 1."""
    return float((one == other).mean())


def as_text(found: np.ndarray) -> str:
    return found.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hex digits, four for each place) of every row.

    Other columns are left out. Equal texts have equal fingerprints; null counts as the empty text, whose
    digits are zeros. Repeated rows and rows without a doc_id keep their place in the result. An empty table
    gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_text(fingerprint((t.as_py() or "").encode())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, "doc_id long, fingerprint string")


_FIELDS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def _edited(text: str, following: str) -> str:
    size = len(text) // 4
    return text[: len(text) - size] + following[:size]


def _report(doc_id: int | None, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    changed = _edited(text, following).encode()
    found = own if changed == text.encode() else fingerprint(changed)
    return doc_id, len(text), hashlib.sha256(changed).hexdigest(), as_text(own), as_text(found), likeness(own, found), likeness(own, other)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with the next one of its partition. The first and the last also leave their text, for those next door."""
    from pyspark import TaskContext

    part, kept, first = TaskContext.get().partitionId(), None, True

    def packed(rows: list[tuple], ends: list[tuple]) -> pa.RecordBatch:
        lines = [(*r, None, None, None) for r in rows] + [(e[0], *[None] * (len(_NAMES) - 1), part, e[1], e[2]) for e in ends]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.bool_(), pa.string()]
        columns = zip(*lines, strict=True) if lines else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*_NAMES, "part", "last", "text"])

    for batch in batches:
        for at in range(0, len(batch), 256):
            rows, ends = [], []
            for doc_id, text in zip(batch.column("doc_id").slice(at, 256).to_pylist(), batch.column("text").slice(at, 256).to_pylist(), strict=True):
                text = text or ""
                own = fingerprint(text.encode())
                if first:
                    ends.append((doc_id, False, text))
                else:
                    rows.append(_report(*kept, text, own))
                kept, first = (doc_id, text, own), False
            yield packed(rows, ends)
    if not first:
        yield packed([], [(kept[0], True, kept[1])])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            doc_id, text, following = (batch.column(c)[at].as_py() for c in ("doc_id", "text", "following"))
            line = _report(doc_id, text, fingerprint(text.encode()), following, fingerprint(following.encode()))
            yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, line, strict=True))], pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in _NAMES[2:5]], *[(n, pa.float64()) for n in _NAMES[5:]]]))


def edit_report(docs: DataFrame) -> DataFrame:
    """Shows what fingerprints say about an edit and about another text.

    Each text's last quarter is replaced by as many characters from the start of the next document, in order
    of doc_id; after the last document comes the first. Returns one row per input row: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document). Other columns are left out. Null texts count as empty. Rows without a doc_id
    come first, and rows that share a doc_id follow each other by a hash of their text. A document alone is
    its own next one. An empty table gives an empty result.

    Documents are dealt out by ranges of doc_id, so each one's successor is at hand in the same task. Only
    the two texts at the ends of each range travel once more.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    found = texts.repartitionByRange("doc_id").sortWithinPartitions(*order).mapInArrow(_follow, f"{_FIELDS}, part int, last boolean, text string").checkpoint()
    ends = found.where("part is not null").select("part", "last", "doc_id", "text")
    # One row for each range that holds documents, so this window's size is the number of tasks.
    parts = ends.where("not last").select("part")
    every = Window.orderBy("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(every), F.min("part").over(Window.partitionBy(F.lit(1)))).alias("next"))
    lasts, firsts = ends.where("last").drop("last"), ends.where("not last").select(F.col("part").alias("next"), F.col("text").alias("following"))
    met = lasts.join(following, "part").join(firsts, "next").select("doc_id", "text", "following").mapInArrow(_meet, _FIELDS)
    return found.where("part is null").select(*_NAMES).unionByName(met)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how near they are."""
    return edit_report(corpus.table(spark, tables, "documents"))

"""Order min-hash fingerprints: a plain reading of the method, edits, and rows at the ends of tasks."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from meteoflow.llm import buffers, ordermin

SCHEMA = "doc_id long, text string, part int, last string"  # the last two clash with names used inside


def plain(text: bytes) -> list[int]:
    """The fingerprint by plain sorting, one place at a time."""
    if not text:
        return [0] * ordermin.PLACES
    size = min(ordermin.PIECE, len(text))
    hashes = buffers.RollingHash(buffers.byte_codes(np.frombuffer(text, np.uint8))).every(size)
    seen, keys = {}, []
    for k in range(len(text) - size + 1):
        piece = text[k : k + size]
        seen[piece] = seen.get(piece, -1) + 1
        keys.append(int(buffers.mixed(np.array([int(hashes[k]) + seen[piece] * 0x9E3779B97F4A7C15 & 2**64 - 1], np.uint64))[0]) >> 32)
    out = []
    for factor in ordermin._FACTORS.tolist():
        chosen = sorted(sorted(range(len(keys)), key=lambda k: (keys[k] * factor & 2**32 - 1, k))[: ordermin.TUPLE])
        value = np.zeros(1, np.uint64)
        for k in chosen:
            value = buffers.mixed(value * np.uint64(31) + hashes[k : k + 1])
        out.append(int(value[0]) >> 48)
    return out


def test_fingerprint_follows_the_method():
    rng = random.Random(1)
    for text in [b"", b"a", b"abcdefgh", b"ab" * 40, bytes(rng.choices(b"ab ", k=300)), "é bücher ".encode() * 9, rng.randbytes(ordermin.BLOCK * 2 + 77)]:
        assert ordermin.fingerprint(text).tolist() == plain(text)


def test_order_and_edits_show():
    rng, edited, moved = random.Random(2), [], []
    for _ in range(30):
        sentences = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(9)) for _ in range(40)]
        text = ordermin.fingerprint(" ".join(sentences).encode())
        edited.append(ordermin.likeness(text, ordermin.fingerprint(" ".join(sentences[:36] + sentences[:4]).encode())))
        moved.append(ordermin.likeness(text, ordermin.fingerprint(" ".join(rng.sample(sentences, 40)).encode())))
    # Nine tenths of both texts are shared, so about (0.9 / 1.1) ** 2 of the places are; moving all sentences halves them.
    assert abs(np.mean(edited) - 0.67) < 0.06 and 0.35 < np.mean(moved) < 0.57


def test_every_document_meets_the_next(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdé 𝄞", k=rng.choice([0, 1, 3, 5, 80, 900]))) for _ in range(60)] + [None, "x" * 300_000, "same text here", "same text here"]
    ids = [7 * i for i in range(len(texts))]
    rows = [(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in ordermin.edit_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert sorted(got) == ids
    whole = [t or "" for t in texts]
    prints = [ordermin.fingerprint(t.encode()) for t in whole]
    for k, (i, text) in enumerate(zip(ids, whole, strict=True)):
        after = (k + 1) % len(whole)
        edited = text[: len(text) - len(text) // 4] + whole[after][: len(text) // 4]
        other = ordermin.fingerprint(edited.encode())
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (ordermin.as_text(prints[k]), ordermin.as_text(other))
        assert (got[i].near_edited, got[i].near_next) == (ordermin.likeness(prints[k], other), ordermin.likeness(prints[k], prints[after]))


def test_odd_tables(spark):
    assert ordermin.edit_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert ordermin.fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = ordermin.edit_report(spark.createDataFrame([(4, "abcdefgh", 1, "")], SCHEMA)).collect()
    assert [(r.doc_id, r.edited_sha256, r.near_next) for r in alone] == [(4, hashlib.sha256(b"abcdefab").hexdigest(), 1.0)]
    rows = [(1, "a b", 1, ""), (1, "a b", 1, ""), (1, "c", 1, ""), (None, "d", 1, ""), (None, None, 1, "")]
    assert sorted(str(r.doc_id) for r in ordermin.edit_report(spark.createDataFrame(rows, SCHEMA)).collect()) == ["1", "1", "1", "None", "None"]
    found = ordermin.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and found[0].fingerprint == found[1].fingerprint

"""Phrase mining against plain counting."""

from __future__ import annotations

import collections
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from meteoflow.llm import collocations

SCHEMA = "doc_id long, lang string, text string, code int, a string"  # the last two clash with names used inside
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, longest, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k : k + size]] = max(inside[p[k : k + size]], a)
        lines = []
        for p, a in frequent.items():
            if inside[p] < a:
                score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                lines.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(lines)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: rng.choice(["The", "of", "red", "Éa", "über", "x" * 50, "a-b", "𝄞", "tea", "cup"])
    ends = [" ", " ", " ", "  \t", ", ", ".", "\n", "\x0b "]
    made = [("en" if rng.random() < 0.7 else rng.choice(["de", None, "und"]), "".join(word() + rng.choice(ends) for _ in range(rng.randint(0, 60)))) for _ in range(250)]
    return [*made, ("en", None), ("en", ""), ("en", "new york city " * 40), ("en", "kilo lima mike november oscar papa, " * 30), (None, "tea " * 500)]


@pytest.mark.parametrize(("phrases", "longest", "top"), [(1_000_000, 5, 2000), (25, 3, 9)])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, phrases, longest, top):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", phrases)  # the smaller one needs several tries a level
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], SCHEMA)
    got = sorted(map(tuple, collocations.collocations(docs, least=20, longest=longest, top=top).collect()))
    assert got == plain(rows, 20, longest, top) and len(got) > 9


def test_each_level_reads_the_texts_once(spark, rows, monkeypatch, tmp_path):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 5)
    found = collocations._vocabulary
    monkeypatch.setattr(collocations, "_vocabulary", lambda words: (found(words)[0], 30))  # wide numbers, so phrases take several columns

    def logged(batches):
        with (tmp_path / "reads").open("a") as log:
            log.write("x")
        yield from batches

    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], SCHEMA).coalesce(1).mapInArrow(logged, SCHEMA)
    got = sorted(map(tuple, collocations.collocations(docs, least=20).collect()))
    assert got == plain(rows, 20, 5, 2000)
    assert len((tmp_path / "reads").read_text()) == 5  # words, then phrases of two to five


def test_trie_accepts_its_phrases_alone():
    rng = np.random.default_rng(3)
    for depth in (1, 2, 4):
        phrases = np.unique(rng.integers(0, 12, (200, depth)).astype(np.uint64) * np.uint64(2**60 + 1), axis=0)
        trie = collocations.Trie.build(phrases, np.arange(len(phrases)) + 5)
        text, linked = rng.integers(0, 14, 3000).astype(np.uint64) * np.uint64(2**60 + 1), rng.random(3000) < 0.9
        known = {tuple(p): k + 5 for k, p in enumerate(phrases.tolist())}
        want = [(i, known[p]) for i in range(3001 - depth) if linked[i : i + depth - 1].all() and (p := tuple(text[i : i + depth].tolist())) in known]
        at, state = trie.states(text, linked)
        assert list(zip(at.tolist(), trie.accepts[state].tolist(), strict=True)) == want


@pytest.mark.parametrize("gathered", [1 << 18, 40])
def test_a_task_hands_over_repeated_phrases_once(monkeypatch, gathered):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 200)
    monkeypatch.setattr(collocations, "GATHERED_COUNTS", gathered)  # the smaller one adds up several times
    texts = ["one two three four five six seven"] * 40
    batch = lambda times: pa.RecordBatch.from_pydict({"lang": ["en"] * 40 * times, "text": texts * times})
    codes = np.unique(np.concatenate([s[3] for s in collocations._slices(iter([batch(1)]))]))
    tries = [SimpleNamespace(value=collocations.Trie.build(codes[:, None], np.arange(len(codes)) + 1))]
    for length, phrases in ((2, 6), (4, 4), (5, 3)):
        for times in (1, 5):
            made = pa.Table.from_batches(collocations._counted(tries, 20, length, None)(iter([batch(times)])))
            assert made.column("count_all").to_pylist() == [40 * times] * phrases


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(1, None, None, 1, "")], SCHEMA)).collect() == []

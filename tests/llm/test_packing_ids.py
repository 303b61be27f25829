"""The ids of packed pieces against the tokenizer itself, on a whole table and on odd texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meteoflow.llm import packing

ODD = ["<|endoftext|> The End. Of it.", "The End. of, é. É, ×. ÷, a.\nb.\tc.", "", None, "a. b", ". ,", "x.", " . a . ", "ß. ÿ, À.\n", "\x0b\x0c\r", "ÉCOLE école. " * 900, "z" * 70_000, " a. b. c", "1. 2, a1. b"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(path, texts, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            yield doc, k, start, len(own), zlib.crc32(own.tobytes())


def test_ids_are_the_tokenizers_own(spark, sf001, path):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack(docs, path, 4096).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == list(pieces(path, texts, 4096))


def test_a_small_table_of_words_is_renewed(path, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 40)
    words, tokenizer = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for k in range(30):
        texts = [" ".join(f"word{(k * 7 + j) % 90}x" for j in range(25)).encode(), b"", b"again and again"]
        bounds = np.cumsum([0, *map(len, texts)])
        ids, edges = words.encode(np.frombuffer(b"".join(texts), np.uint8), bounds, 1)
        assert [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)] == [[*tokenizer.encode(t.decode(), add_special_tokens=False).ids, 1] for t in texts]


def test_word_table_finds_what_it_holds():
    table, rng = packing.WordTable(500), np.random.default_rng(1)
    # Few low bits, so that many words want the same place.
    hashes = np.unique(rng.integers(1, 2**20, 900).astype(np.uint64) << np.uint64(9))[:500]
    for part in np.array_split(rng.permutation(hashes), 7):
        assert (table.find(part) == -1).all()
        table.add(part, [[int(h) % 97] * (int(h) % 4) for h in part])
    at = table.find(hashes)
    assert len(np.unique(at)) == 500 and (table.find(hashes + np.uint64(1)) == -1).all()
    assert all(table.ids[table.starts[a] : table.starts[a] + table.sizes[a]].tolist() == [int(h) % 97] * (int(h) % 4) for a, h in zip(at, hashes, strict=True))


def test_buffers_of_no_texts(path):
    ids, edges = packing.WordTokenizer(path).encode(np.zeros(0, np.uint8), np.zeros(3, np.int64), 1)
    assert ids.tolist() == [1, 1] and edges.tolist() == [0, 1, 2]

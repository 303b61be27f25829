"""The corpus pipeline on a whole table with planted documents."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001, tmp_path):
    rows = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    item = next(r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() if r.text and len(r.text.split()) >= 15)
    clean = "The old harbour wall was repaired by {} masons over one long and quiet summer while gulls watched from the roofs."
    # Made-up documents: one of its own, a copy of it, one that quotes a benchmark item, one with an address, and an empty one.
    planted = {10**6: clean.format("nine"), 10**6 + 1: clean.format("nine"), 10**6 + 2: item, 10**6 + 3: "Please write to a.b7@mail.example.org before the ferry leaves the northern pier on Monday.", 10**6 + 4: None}
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = [tuple({"doc_id": i, "text": t, "lang": "en", "source": "planted", "n_chars": len(t or "")}.get(c) for c in docs.columns) for i, t in planted.items()]
    docs.unionByName(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    packed = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed.setdefault(r.doc_id, []).append(r)
    assert 10**6 in packed and 10**6 + 3 in packed and not {10**6 + 1, 10**6 + 2} & set(packed)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, text in ((10**6, planted[10**6]), (10**6 + 3, planted[10**6 + 3].replace("a.b7@mail.example.org", "<email>"))):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert [(r.length, r.ids_crc32) for r in packed[doc]] == [(len(ids), zlib.crc32(ids.tobytes()))]
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & set(packed)) <= len(toxic) / 4 and len(set(packed) & set(rows)) > len(rows) / 2
    fills = {}
    for r in (r for found in packed.values() for r in found):
        fills.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in fills.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1].tolist()] and sum(n for _, n in parts) <= 4096


def test_no_documents(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

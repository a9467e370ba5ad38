"""The corpus pipeline from stored tables to token ids, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_toxic_copied_and_leaked_documents(spark, documents, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(["ta", "ro", "mi", "len", "su", "ka"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts, toxic = [None, ""], {}
    for i in range(2, 400):
        # Made-up toxic words share a stem.
        bad = i % 5 == 0
        texts.append(f"{prose(40)} grobix{word()} {prose(20)} vulbex{word()}" if bad else prose(62))
        toxic[i] = int(bad)
    item = prose(30)
    copied, leaked = len(texts), len(texts) + 1
    texts += [texts[3], f"{prose(200)} {item} {prose(100)}"]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i, bad in toxic.items() if not bad}
    assert {0, 1, 3} <= kept and not {copied, leaked} & kept
    assert len(clean - kept) <= 0.02 * len(clean) and len(kept - clean - {0, 1}) <= 0.1 * (len(toxic) - len(clean))

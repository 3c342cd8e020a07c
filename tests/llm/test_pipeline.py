"""Every stage decides on what its predecessor has kept."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "ri", "on", "el", "su", "mi", "po"]) for _ in range(rng.randrange(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = {k: prose(90) for k in range(200)} | {k: prose(90).replace(" ", "%%% ") for k in range(200, 300)}
    item = prose(30)
    rows |= {300: rows[7], 301: rows[7].upper(), 302: f"{prose(40)} {item} {prose(40)}",
             303: prose(80) + " password=0a1b2c3d4e5f6a7b"}  # made up for the test
    docs = spark.createDataFrame([(k, t, "en", "src", len(t)) for k, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    kept = docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, kept, scratch_dir)
        assert kept.schema == docs.schema or kept.dtypes == docs.dtypes, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not [k for k in texts if 200 <= k < 300]
    assert {300, 301, 302}.isdisjoint(texts)
    assert len([k for k in texts if k < 200]) >= 195
    assert texts[303].endswith("[SECRET]")
    final = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in final.select("doc_id").collect()} == set(texts)

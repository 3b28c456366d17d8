"""The corpus pipeline, stage by stage, on odd documents with columns named like the stages' own. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, id int, hash string, score int, copy string, rate int, n_words int, `a.b` int"


def test_stages_keep_clean_documents_and_all_columns(spark, texts, tmp_path):
    draw = random.Random(12)
    clean = [(1000 + i, " ".join(draw.choice("river stone walks under green light often slow bird house".split()) + draw.choice("abcdefgh") for _ in range(80))) for i in range(30)]
    passage = "made up question about seven blue lamps that hang over nine quiet harbours in spring".split()
    rows = [(i, text, lang, source, i, "h", 7, "c", 8, 9, i) for lang in ("en", None) for i, text in [*clean, (2000, " ".join(passage)), *texts]
            for source in [draw.choice(["src0", "src1", None])]]
    spark.createDataFrame([(1, " ".join(passage)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for labelled in (True, False):
        docs = spark.createDataFrame([r for r in rows if (r[2] == "en") == labelled], SCHEMA)
        own = {tuple(r) for r in docs.collect()}
        for name, stage in pipeline.STAGES[:-1]:
            before = docs
            docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), SCHEMA)
            left = {r["doc_id"] for r in docs.collect()}
            assert docs.columns == before.columns and {tuple(r) for r in docs.collect()} <= own
            if name != "mixture":
                assert left >= {i for i, _ in clean}, name
            if name == "benchmark":
                assert 2000 not in left
        assert pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count() > 0


def test_stages_take_no_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, docs, str(tmp_path)).count() == 0 for _, stage in pipeline.STAGES)

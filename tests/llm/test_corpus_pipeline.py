"""Stages of the corpus pipeline on odd rows; texts are made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages_take_odd_rows(spark, tmp_path):
    text = "\n".join(f"line {k} of a plain text that nobody else has" for k in range(40))
    rows = [(1, text, "en", "a", len(text)), (2, text, "en", None, None), (3, None, None, None, None), (4, "", None, None, 0), (None, "no id", None, None, 5)]
    spark.createDataFrame([(9, " ".join(f"q{k}" for k in range(20)))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*rows, (7, " ".join(f"q{k}" for k in range(20)), "en", "a", 1)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 3, 4, None}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 7 not in {r.doc_id for r in out} and 1 in {r.doc_id for r in out}

"""The corpus pipeline as a whole."""

import pytest

import corpus_pipeline
from reelscope.llm import mixing


def test_result_is_in_mixed_order_over_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    rows = [(i, f"text {i} " * (1 + i % 50), "big" if i % 4 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    slots = {r["doc_id"]: r["slot"] for r in mixing.schedule_documents(docs, mixing.tempered_weights(docs)).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert len(result.inputFiles()) > 1
        got = [slots[r["doc_id"]] for r in result.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows) and got == sorted(got)


@pytest.mark.parametrize("rows", [0, 60])
def test_all_stages_with_odd_column_names(spark, tmp_path, rows):
    """Made-up documents; some columns are named like the stages' own or hold dots."""
    text = lambda i: " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(30 + i % 9))
    made = [(i, text(i % 50) if i % 11 else None, "ab"[i % 2], "en", i, f"row {i}", 3) for i in range(rows)]
    spark.createDataFrame(made, "doc_id bigint, text string, source string, `meta.lang` string, key bigint, row string, slot int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(rows)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "source", "meta.lang", "key", "row", "slot", "token_ids", "n_tokens"} <= set(result.columns)
    got = result.collect()
    assert len(got) <= min(rows, 50) and all(r["row"] == f"row {r['doc_id']}" and r["meta.lang"] == "en" for r in got)

"""The corpus pipeline over a small table."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_hands_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*columns, "token_ids", "decoded"]
    assert 0.5 * n < out.count() < n
    assert out.where("size(token_ids) = 0 or n_chars <> length(text)").count() == 0


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "12 - 3", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [(1, "Some text", None)]


def test_further_columns_pass_through_every_filtering_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"score": F.lit(7.5), "lang_pred": F.lit("x"), "n_dropped": F.lit(3)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns
        assert [tuple(r) for r in found.select("score", "lang_pred", "n_dropped").distinct().collect()] == [(7.5, "x", 3)]
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_token_encoding_runs_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    coded = corpus_pipeline.encode_tokens(spark, docs, "")
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: len(r.token_ids) > 0 for r in coded.collect()} == {1: True, 2: False}

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr(
        "*", "1 as score", "2 as n_removed", "3 as predicted", "4 as digest")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = docs.count(), docs.columns
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert 0.6 * before < docs.count() <= before
    assert docs.selectExpr("sum(n_tokens) = sum(size(tokens))").first()[0]


@pytest.mark.parametrize("number", range(5))
def test_stages_take_empty_tables(spark, small, number):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[number][1](spark, docs, small).count() == 0

"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, rpad

import corpus_pipeline
from gazeloom.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING
from tests.llm.made_up import documents


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.redact_secrets, corpus_pipeline.pack_sequences]
)
def test_stages_limit_arrow_batch_size(spark, setting, stage):
    @arrow_udf("long")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    setting(BATCH_BYTES_SETTING, 1)
    spark.conf.unset(BATCH_BYTES_SETTING)
    stage(spark, documents(spark, [(1, "a text")]), "")
    texts_df = spark.range(0, 12, 1, 1).select(
        rpad(col("id").cast("string"), BATCH_BYTES // 4, "x").alias("text")
    )
    assert texts_df.select(F.max(count_batch_rows("text"))).first()[0] <= 5


def test_preserves_custom_batch_limit_and_fully_redacts_large_batches(spark, setting):
    setting(BATCH_BYTES_SETTING, 64 << 20)
    custom_limit = spark.conf.get(BATCH_BYTES_SETTING)
    long_text = "z " * (BATCH_BYTES // 2)
    # The password is a dummy test value.
    docs = documents(
        spark, [(1, long_text), (2, None), (3, ""), (4, "password: opensesame")]
    ).coalesce(1)
    redacted = dict(
        corpus_pipeline.redact_secrets(spark, docs, "")
        .select("doc_id", "text")
        .collect()
    )
    assert redacted == {1: long_text, 2: None, 3: "", 4: "password: <SECRET>"}
    assert spark.conf.get(BATCH_BYTES_SETTING) == custom_limit

"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, redacts secrets, then packs the result.
Each stage's output is written to shared storage and read back by the next stage. All stages except
the last preserve their input columns. Empty input produces empty output.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct, when

from gazeloom.llm.corpus import filter_by_decisions
from gazeloom.llm.exact_dedup import duplicate_groups
from gazeloom.llm.jaccard_join import find_similar_documents
from gazeloom.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_predict_toxicity,
    build_packing_plan,
)
from gazeloom.llm.secret_scan import redacted
from gazeloom.llm.shingles import Similarity
from gazeloom.llm.tasks import limit_arrow_batch_size
from gazeloom.runtime import (
    unique_folder_path,
    tuned,
    work_files,
    checkpoint_to_parquet,
)
from gazeloom.sources.tables import load

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark decodes 4,096 rows per batch by default. For text columns, the arrays are large enough to force heap growth.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def _with_small_batches(stage: Stage) -> Stage:
    """Run a stage with small Arrow and Parquet batches. Stages share executors, so retained memory accumulates."""

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_arrow_batch_size(spark)
        with tuned(spark, _SMALL_BATCH_CONF):
            return stage(spark, docs, sf_dir)

    return wrapper


def _filter_kept_rows(
    docs: DataFrame, decision_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows ``decision_fn`` marks as kept. Its temp files can be corpus-sized, so are deleted eagerly."""
    decisions_path = unique_folder_path(docs.sparkSession, "decisions")
    with work_files():
        decision_fn(docs).select("row_key", "kept").write.parquet(decisions_path)
    return filter_by_decisions(docs, docs.sparkSession.read.parquet(decisions_path))


@_with_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return docs.where(fit_predict_toxicity(docs, sf_dir) < TOXICITY_THRESHOLD)


@_with_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the highest id. Null text is treated as empty."""
    return _filter_kept_rows(docs, duplicate_groups)


@_with_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each connected component of near duplicates. Texts with no words are kept."""
    return _filter_kept_rows(
        docs, lambda df: find_similar_documents(df, Similarity(words=5, percent=80))
    )


@_with_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed. No rows are dropped."""
    with_clean_text = docs.select(
        struct("*").alias("row"), redacted("text").alias("clean")
    )
    redacted_row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("clean").cast(docs.schema["n_chars"].dataType)
        )
    row = when(expr("clean != row.text"), redacted_row).otherwise(col("row"))
    return with_clean_text.select(row.alias("row")).select("row.*")


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs

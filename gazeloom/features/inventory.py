"""Profiling of the sample table by cohort, participant, recording and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    trunc,
    when,
    xxhash64,
)

from gazeloom.features.fixations import finite_duration
from gazeloom.features.order import FILE_ORDER, has_recording_key, with_file_order
from gazeloom.features.pupil import DIAMETERS, is_complete
from gazeloom.functions.gaze import (
    cohort_from_file_name,
    is_not_measured,
    is_unparsable,
)
from gazeloom.names import RECORDING
from gazeloom.operators.timeline import number_rows
from gazeloom.runtime import checkpoint

QUALITY_CLASSES = ("dropped", "unparsable", "sentinel", "usable")
# 2^14 HyperLogLog registers give distinct counts with a standard error below 1 percent.
SKETCH_BITS = 14


def summarize_cohorts(samples: DataFrame) -> DataFrame:
    """Count samples, files, participants and recordings per cohort, plus samples with a mismatched project name."""
    per_file = (
        samples.withColumn("cohort", cohort_from_file_name(col("file_name")))
        .groupBy("cohort", "file_name", *RECORDING)
        .agg(
            count("*").alias("n_samples"),
            expr("count_if(NOT project_name <=> cohort) AS n_relabelled"),
        )
    )
    return per_file.groupBy("cohort").agg(
        F.sum("n_samples").alias("n_samples"),
        count_distinct("file_name").alias("n_files"),
        F.sum("n_relabelled").alias("n_relabelled"),
        F.sum(when(has_recording_key(), 0).otherwise(col("n_samples"))).alias(
            "n_unnamed"
        ),
        count_distinct(when(has_recording_key(), col("participant"))).alias(
            "n_participants"
        ),
        count_distinct(*RECORDING).alias("n_recordings"),
    )


def get_recorded_participants(samples: DataFrame) -> DataFrame:
    """Return the distinct participants with at least one recording."""
    return samples.where(has_recording_key()).select("participant").distinct()


def get_first_samples(samples: DataFrame) -> DataFrame:
    """Return each participant's first sample, rank by first appearance, and recording and sample counts."""
    per_file = (
        samples.where(has_recording_key())
        .groupBy(*RECORDING, "file_name")
        .agg(F.min("row_in_file").alias("row_in_file"), count("*").alias("n_samples"))
    )
    per_participant = (
        with_file_order(per_file)
        .groupBy("participant")
        .agg(
            F.min(struct(*FILE_ORDER, "row_in_file")).alias("first"),
            count_distinct("recording").alias("n_recordings"),
            F.sum("n_samples").alias("n_samples"),
        )
    )
    return number_rows(checkpoint(per_participant), "seen_rank", ["first"]).selectExpr(
        "participant",
        "seen_rank",
        "first.file_name AS first_file_name",
        "first.row_in_file AS first_row_in_file",
        "n_recordings",
        "n_samples",
    )


def quality_report(samples: DataFrame) -> DataFrame:
    """Report data quality per recording: samples lost to cleaning by reason, plus file and cohort counts."""
    right, left = map(col, DIAMETERS)
    dropped, unparsable, sentinel, usable = QUALITY_CLASSES
    quality = (
        when(~is_complete(), dropped)
        .when(is_unparsable(right) | is_unparsable(left), unparsable)
        .when(is_not_measured(right) | is_not_measured(left), sentinel)
        .otherwise(usable)
    )
    class_count_cols = [f"n_{name}" for name in QUALITY_CLASSES]
    null_count_cols = ["n_no_type", "n_no_duration"]
    per_file = (
        samples.where(has_recording_key())
        .withColumn("quality", quality)
        .groupBy(*RECORDING, "file_name")
        .agg(
            count("*").alias("n_samples"),
            *[
                count_if(col("quality") == name).alias(f"n_{name}")
                for name in QUALITY_CLASSES
            ],
            count_if(col("movement_type").isNull()).alias("n_no_type"),
            count_if(finite_duration().isNull()).alias("n_no_duration"),
        )
    )
    return (
        with_file_order(per_file)
        .groupBy(*RECORDING)
        .agg(
            count("*").alias("n_files"),
            expr("IF(min(is_control) = max(is_control), 1L, 2L) AS n_cohorts"),
            *[
                F.sum(name).alias(name)
                for name in ("n_samples", *class_count_cols, *null_count_cols)
            ],
        )
        .withColumn("usable_share", expr("n_usable / n_samples"))
        .select(
            *RECORDING,
            "n_samples",
            "n_files",
            "n_cohorts",
            *class_count_cols,
            "usable_share",
            *null_count_cols,
        )
    )


def monthly_reach(samples: DataFrame) -> DataFrame:
    """Count samples and recordings per cohort and month, with approximate monthly and cumulative participant counts.

    The cumulative count is a union of the monthly HLL sketches, so the samples are scanned only once.
    """
    month = trunc(col("exported_at").cast("date"), "month").alias("export_month")
    cohort = cohort_from_file_name(col("file_name")).alias("cohort")
    # Sketch updates are slow, so pre-aggregate the samples by recording.
    per_month = (
        samples.where(has_recording_key())
        .groupBy(cohort, month, *RECORDING)
        .count()
        .groupBy("cohort", "export_month")
        .agg(
            F.sum("count").alias("n_samples"),
            hll_sketch_agg(xxhash64("participant"), SKETCH_BITS).alias("participants"),
            count("*").alias("n_recordings"),
        )
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("export_month")
    return per_month.select(
        "cohort",
        "export_month",
        "n_samples",
        hll_sketch_estimate("participants").alias("n_participants"),
        "n_recordings",
        hll_sketch_estimate(
            hll_union_agg("participants").over(cumulative_window)
        ).alias("participants_to_date"),
    )

"""Sample-level queries: ordering, data profiling and pupil diameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gazeloom.features import inventory, pupil
from gazeloom.features.order import number_samples
from gazeloom.functions.gaze import cohort_from_file_name
from gazeloom.jobs.ingest import clean_and_report
from gazeloom.names import EYES
from gazeloom.operators.quantiles import estimate_percentiles
from gazeloom.runtime import unique_folder_path
from gazeloom.sources.tables import load


def sample_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the samples of both cohorts in the global order that all deltas and runs depend on."""
    return number_samples(load(spark, data_dir, "gaze_samples"))


def cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sample's cohort from its file name and summarize each cohort."""
    return inventory.summarize_cohorts(load(spark, data_dir, "gaze_samples"))


def participants_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List participants in order of first appearance, with their recording and sample counts."""
    return inventory.get_first_samples(load(spark, data_dir, "gaze_samples"))


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples lost during cleaning, by recording and reason."""
    return inventory.quality_report(load(spark, data_dir, "gaze_samples"))


def approx_study_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of participants and recordings per cohort."""
    return inventory.monthly_reach(load(spark, data_dir, "gaze_samples"))


def clean_pupil(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Drop incomplete samples and parse the diameters. Report unparsable values, or fail on them if ``strict``."""
    return clean_and_report(
        load(spark, data_dir, "gaze_samples"),
        unique_folder_path(spark, "cleaning"),
        strict,
    )


def unparsable_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-numeric diameter values by file, line and eye, so they can be fixed at the source."""
    return pupil.find_unparsable_diameters(load(spark, data_dir, "gaze_samples"))


def pupil_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pupil's absolute change between consecutive complete samples within a recording."""
    return pupil.pupil_changes(load(spark, data_dir, "gaze_samples"))


def pupil_deltas_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pupil deltas over the global sample order, ignoring recording and participant boundaries."""
    return pupil.pupil_changes(load(spark, data_dir, "gaze_samples"), literal=True)


def pupil_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and standard deviation of the pupil deltas per recording and eye."""
    return pupil.pupil_statistics(load(spark, data_dir, "gaze_samples"))


def approx_pupil_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pupil delta percentiles per cohort and eye, to distinguish normal variation from artefacts."""
    deltas_df = pupil_deltas(spark, data_dir).withColumn(
        "cohort", cohort_from_file_name(col("file_name"))
    )
    per_eye_df = deltas_df.unpivot(
        "cohort", [col(f"diff_{eye}").alias(eye) for eye in EYES], "eye", "change"
    )
    return estimate_percentiles(
        per_eye_df, ["cohort", "eye"], "change", [25, 50, 75, 95, 99], rank_error=0.001
    )

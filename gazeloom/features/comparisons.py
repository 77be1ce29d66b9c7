"""Per-feature comparisons. Each returns one row per feature, even for empty input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gazeloom.names import CONTROL_COHORT, FEATURES, RECORDING, TEST_COHORT
from gazeloom.runtime import checkpoint, create_small_df, repartition_by_keys

_POOLED_VARIANCE = """
    ((n_test - 1) * pow(std_test, 2) + (n_control - 1) * pow(std_control, 2)) / (n_test + n_control - 2)"""


def _aggregate_by_feature(long_df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate long-format rows by feature. Null placeholder rows keep features with no values in the output."""
    placeholders = create_small_df(
        long_df.sparkSession, [{"feature": name} for name in FEATURES], "feature string"
    )
    return (
        long_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*map(expr, agg_exprs))
    )


def compare_cohorts(recordings: DataFrame) -> DataFrame:
    """Compute each feature's count, mean and standard deviation per cohort, with Cohen's d as ``effect_size``."""
    agg_exprs = []
    for suffix, cohort in (("test", TEST_COHORT), ("control", CONTROL_COHORT)):
        value = f"IF(cohort = '{cohort}', value, NULL)"
        agg_exprs += [
            f"count({value}) AS n_{suffix}",
            f"avg({value}) AS mean_{suffix}",
            f"stddev_samp({value}) * IF(min({value}) < max({value}), 1, 0) AS std_{suffix}",
        ]
    effect_size = f"""
        CASE WHEN std_test + std_control > 0 THEN try_divide(mean_test - mean_control, sqrt({_POOLED_VARIANCE})) END"""
    long_df = recordings.unpivot("cohort", list(FEATURES), "feature", "value")
    return _aggregate_by_feature(long_df, *agg_exprs).withColumn(
        "effect_size", expr(effect_size)
    )


def compare_feature_variants(
    per_recording_df: DataFrame, literal_df: DataFrame
) -> DataFrame:
    """Summarize the differences between the per-recording and literal variants of each feature."""
    stack_args = ", ".join(
        f"'{name}', CAST(own.{name} AS DOUBLE), CAST(carried.{name} AS DOUBLE)"
        for name in FEATURES
    )
    # Without the checkpoints, each join task would also hold both variants' sorts and aggregations in memory.
    variants = checkpoint(per_recording_df), checkpoint(literal_df)
    n_rows = sum(variant.count() for variant in variants)
    left_df, right_df = (
        repartition_by_keys(variant, RECORDING, n_rows) for variant in variants
    )
    joined = left_df.alias("own").join(right_df.alias("carried"), list(RECORDING))
    return _aggregate_by_feature(
        joined.selectExpr(f"stack({len(FEATURES)}, {stack_args}) AS (feature, a, b)"),
        "count(a - b) AS n_both",
        "count_if((a IS NULL) <> (b IS NULL)) AS n_one_sided",
        "avg(IF(b IS NULL, NULL, a)) AS mean_per_recording",
        "avg(IF(a IS NULL, NULL, b)) AS mean_literal",
        "avg(abs(a - b)) AS mean_gap",
        "max(abs(a - b)) AS max_gap",
    )


def compute_reliability(recordings: DataFrame) -> DataFrame:
    """Compute each feature's test-retest reliability across a participant's recordings: one-way ANOVA and ``icc``."""
    participant_stats = (
        recordings.unpivot("participant", list(FEATURES), "feature", "value")
        .dropna(subset="value")
        .groupBy("feature", "participant")
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) * count(*) AS squares"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )
    # Use covariances to compute sum(n * (mean - grand mean)^2) in one pass without subtracting raw sums of squares.
    between_ss = "count(n) * (covar_pop(n * mean, mean) - sum(n * mean) / sum(n) * covar_pop(n, mean))"
    return _aggregate_by_feature(
        participant_stats,
        "coalesce(sum(n), 0) AS n_recordings",
        "count(n) AS n_participants",
        f"CASE WHEN count(n) > 1 THEN greatest({between_ss}, 0) / (count(n) - 1) END AS between_ms",
        "try_divide(sum(squares), sum(n) - count(n)) AS within_ms",
        "try_divide(sum(n) - sum(pow(n, 2)) / sum(n), count(n) - 1) AS typical_count",
        "min(low) < max(high) AS varies",
    ).selectExpr(
        "* EXCEPT (typical_count, varies)",
        "IF(varies, try_divide(between_ms - within_ms, between_ms + (typical_count - 1) * within_ms), NULL) AS icc",
    )

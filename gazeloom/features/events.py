"""Change, run and transition metrics for gaze data, generalized to any ordered event table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from gazeloom.functions.numbers import finite
from gazeloom.operators import steps
from gazeloom.operators.lookup import lookup_join
from gazeloom.operators.pieces import SequenceLayout
from gazeloom.operators.timeline import SLICE, Timeline
from gazeloom.runtime import checkpoint, get_group_limit


def sequence_features(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    state: str,
    run_of: str,
    followed_by: str,
) -> DataFrame:
    """Compute per-key metrics for changes in ``value``, runs of ``run_of`` and their transitions to ``followed_by``.

    Rows are sorted by ``order``, nulls last, and are not deduplicated. NaN and infinite values
    are treated as null.
    """
    keyed_events = events.dropna(subset=list(keys)).select(
        *dict.fromkeys([*keys, *order, value, state])
    )
    sort_cols = tuple(asc_nulls_last(name) for name in order)
    chunked = _split_large_groups(
        keyed_events.withColumn(value, finite(col(value))), keys, sort_cols
    )
    run_start = steps.run_start("in_run")
    metrics = steps.StepMetrics(
        channels={
            "level": steps.to_numeric_channel(col(value)),
            "in_run": col(state).eqNullSafe(run_of),
            "phase": steps.transition_channel(col(state), run_of, followed_by),
        },
        values={
            "change": steps.absolute_change("level"),
            "run_value": run_start.then(steps.from_numeric_channel("level")),
        },
        counts={"n_runs": run_start, "n_transitions": steps.transition("phase")},
    )
    return metrics.measure(
        chunked, SequenceLayout(tuple(keys), ("piece_no",), sort_cols)
    ).select(
        *keys,
        col("n_rows").alias("n_events"),
        "mean_change",
        "max_change",
        "std_change",
        col("n_runs").alias(f"n_{run_of}_runs"),
        col("mean_run_value").alias(f"mean_{run_of}_{value}"),
        col("n_transitions").alias(f"n_{run_of}_to_{followed_by}"),
    )


def _split_large_groups(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column]
) -> DataFrame:
    """Add ``piece_no``, splitting hot keys into chunks because events have no column that bounds chunk size."""
    hot_keys = checkpoint(
        df.groupBy(*keys).count().where(col("count") > get_group_limit(df.sparkSession))
    )
    unsplit_df = df.withColumn("piece_no", lit(0))
    if hot_keys.isEmpty():
        return unsplit_df
    timeline = Timeline.of(
        lookup_join(df, hot_keys, keys, "left_semi", is_stored=True),
        keys,
        sort_cols,
        has_copies=True,
    )
    split_df = timeline.sliced.select(*df.columns, col(SLICE).alias("piece_no"))
    return lookup_join(
        unsplit_df, hot_keys, keys, "left_anti", is_stored=True
    ).unionByName(split_df)

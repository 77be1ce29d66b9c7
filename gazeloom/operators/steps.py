"""Statistics over consecutive rows, computed from mergeable partial aggregates.

A *channel* is a fixed-width column that is null on the rows it does not apply to. A *step* is an
expression over a row's channels and ``previous_<channel>``, the channel's last non-null value on
a preceding row. Missing numeric values are encoded as NaN; see :func:`to_numeric_channel`.
A *piece* is a contiguous chunk of a sequence.

The computation has three stages:

1. :meth:`StepMetrics.summarise` aggregates each piece to one row: statistics of its internal steps
   and the first and last value of each channel. This is the only stage that scans all rows.
2. :func:`with_previous_channel_values` adds the preceding pieces' last values to each summary.
3. :meth:`StepMetrics.pool` adds the step at each piece boundary and merges the summaries per group.

Summaries can be persisted, so late-arriving rows only require recomputing the affected pieces.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, last, lit, row_number, when

from gazeloom.operators.pieces import SequenceLayout
from gazeloom.runtime import checkpoint


@dataclass(frozen=True)
class Step:
    """An expression and the channel whose previous value it depends on."""

    channel: str
    expression: Column

    def then(self, value: Column) -> Step:
        """Return a step that evaluates to ``value`` where this step is true, and null otherwise."""
        return Step(self.channel, when(self.expression, value))


def to_numeric_channel(value: Column) -> Column:
    """Encode a nullable numeric column as a channel, replacing null with NaN so no row is skipped."""
    return coalesce(value, lit(math.nan))


def from_numeric_channel(channel: str) -> Column:
    """Decode a numeric channel by converting NaN back to null."""
    return expr(f"nanvl({channel}, NULL)")


def absolute_change(channel: str) -> Step:
    """Return a numeric channel's absolute change: 0 on its first row, then null if either value is missing."""
    return Step(
        channel,
        expr(
            f"""CASE WHEN previous_{channel} IS NOT NULL THEN nanvl(abs({channel} - previous_{channel}), NULL)
                     WHEN {channel} IS NOT NULL THEN 0 END"""
        ),
    )


def run_start(channel: str) -> Step:
    """Flag the first row of each run of true values in a boolean channel."""
    return Step(channel, expr(f"{channel} AND previous_{channel} IS NOT TRUE"))


def run_exit(channel: str) -> Step:
    """Flag the first row after each run of true values in a boolean channel."""
    return Step(channel, expr(f"previous_{channel} AND NOT {channel}"))


def transition_channel(state: Column, source: str, target: str) -> Column:
    """Encode ``state`` as a channel for :func:`transition`: 1 for ``source``, 2 for ``target``, else 0."""
    return when(state == source, 1).when(state == target, 2).otherwise(0)


def transition(channel: str) -> Step:
    """Flag rows where the target state directly follows the source state."""
    return Step(channel, expr(f"previous_{channel} = 1 AND {channel} = 2"))


@dataclass(frozen=True)
class StepMetrics:
    """Metric definitions: mean, max and standard deviation for ``values``; conditional counts for ``counts``."""

    channels: Mapping[str, Column]
    values: Mapping[str, Step]
    counts: Mapping[str, Step]

    def __add__(self, other: StepMetrics) -> StepMetrics:
        return StepMetrics(
            {**self.channels, **other.channels},
            {**self.values, **other.values},
            {**self.counts, **other.counts},
        )

    def suffixed(self, suffix: str) -> StepMetrics:
        """Return a copy with ``suffix`` appended to each metric name, to avoid collisions when combining."""
        values, counts = (
            {name + suffix: step for name, step in steps.items()}
            for steps in (self.values, self.counts)
        )
        return StepMetrics(self.channels, values, counts)

    def summarise(
        self, df: DataFrame, layout: SequenceLayout, extra_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        """Aggregate each piece to one summary row, including ``n_rows`` and any ``extra_aggs``."""
        piece_window = layout.window()
        preceding_rows = piece_window.rowsBetween(Window.unboundedPreceding, -1)
        steps = {**self.values, **self.counts}
        lagged_channels = dict.fromkeys(step.channel for step in steps.values())
        lagged_df = df.withColumns(dict(self.channels)).select(
            "*",
            row_number().over(piece_window).alias("_index"),
            *[
                last(name, ignorenulls=True)
                .over(preceding_rows)
                .alias(f"previous_{name}")
                for name in lagged_channels
            ],
        )
        inner_steps = {
            f"_{name}": when(
                expr(f"previous_{step.channel} IS NOT NULL"), step.expression
            )
            for name, step in steps.items()
        }
        agg_exprs = [
            "count(*) AS n_rows",
            *[f"count_if(_{name}) AS {name}" for name in self.counts],
        ]
        for name in self.channels:
            index = f"IF({name} IS NULL, NULL, _index)"
            agg_exprs += [
                f"min_by({name}, {index}) AS {name}",
                f"max_by({name}, {index}) AS last_{name}",
            ]
        for name in self.values:
            agg_exprs += [
                f"count(_{name}) AS n_{name}",
                f"coalesce(sum(_{name}), 0) AS sum_{name}",
                f"coalesce(var_pop(_{name}) * count(_{name}), 0) AS squares_{name}",
                f"min(_{name}) AS min_{name}",
                f"max(_{name}) AS max_{name}",
            ]
        return (
            lagged_df.withColumns(inner_steps)
            .groupBy(*layout.piece_key)
            .agg(*map(expr, agg_exprs), *extra_aggs)
        )

    def pool(
        self,
        summaries: DataFrame,
        keys: Sequence[str],
        extra_aggs: Sequence[Column] = (),
    ) -> DataFrame:
        """Merge summaries per group into ``n_rows``, each count, and each value's ``mean_``, ``max_`` and ``std_``.

        ``summaries`` must include the columns added by :func:`with_previous_channel_values`. Statistics
        ignore nulls. ``std_`` is the sample standard deviation and is null for fewer than two values.
        """
        boundary_steps = {
            f"_{name}": step.expression
            for name, step in {**self.values, **self.counts}.items()
        }
        update_exprs = {name: f"{name} + IF(_{name}, 1, 0)" for name in self.counts}
        agg_exprs = [
            "sum(n_rows) AS n_rows",
            *[f"sum({name}) AS {name}" for name in self.counts],
        ]
        for name in self.values:
            update_exprs |= _welford_update_exprs(name)
            agg_exprs += _pooled_statistics(name)
        return (
            summaries.withColumns(boundary_steps)
            .withColumns({name: expr(sql) for name, sql in update_exprs.items()})
            .groupBy(*keys)
            .agg(*map(expr, agg_exprs), *extra_aggs)
        )

    def closing_piece(
        self, summaries: DataFrame, layout: SequenceLayout, channel: str
    ) -> DataFrame:
        """Build an empty sentinel piece that closes a run of ``channel`` still open at the final row.

        Channels that are not lagged by any step keep their values from the final row.
        """
        lagged_channels = {
            step.channel for step in (*self.values.values(), *self.counts.values())
        }
        sum_columns = [
            f"{stat}_{name}" for name in self.values for stat in ("n", "sum", "squares")
        ]
        return (
            summaries.orderBy(*map(desc, layout.piece))
            .limit(1)
            .withColumns(
                {
                    **{name: lit(0) for name in ("n_rows", *self.counts, *sum_columns)},
                    **{
                        f"{stat}_{name}": lit(None)
                        for name in self.values
                        for stat in ("min", "max")
                    },
                    **{
                        name: (
                            lit(None)
                            if name in lagged_channels
                            else col(f"last_{name}")
                        )
                        for name in self.channels
                    },
                    channel: lit(False),
                    f"previous_{channel}": col(f"last_{channel}"),
                }
            )
        )

    def measure(self, df: DataFrame, layout: SequenceLayout) -> DataFrame:
        """Run all three stages to compute the metrics for each sequence independently."""
        summaries = checkpoint(self.summarise(layout.gather(df), layout))
        return self.pool(
            with_previous_channel_values(summaries, layout, self.channels), layout.keys
        )


def with_previous_channel_values(
    summaries: DataFrame, layout: SequenceLayout, channels: Sequence[str]
) -> DataFrame:
    """Add ``previous_<channel>``: the channel's last non-null value in the sequence's preceding pieces."""
    return (
        layout.timeline(summaries)
        .previous(**{f"previous_{name}": col(f"last_{name}") for name in channels})
        .rows
    )


def _welford_update_exprs(name: str) -> dict[str, str]:
    """Build SQL expressions that add the nullable value ``_<name>`` to a summary using Welford's algorithm."""
    n = f"n_{name}"
    total = f"sum_{name}"
    value = f"_{name}"
    m2_increment = f"pow({value} - try_divide({total}, {n}), 2) * {n} / ({n} + 1)"
    return {
        n: f"{n} + IF({value} IS NULL, 0, 1)",
        total: f"{total} + coalesce({value}, 0)",
        f"squares_{name}": f"squares_{name} + coalesce({m2_increment}, 0)",
        f"min_{name}": f"least(min_{name}, {value})",
        f"max_{name}": f"greatest(max_{name}, {value})",
    }


def _pooled_statistics(name: str) -> list[str]:
    """Build SQL aggregates that merge summaries into an overall mean, max and standard deviation.

    The between-piece sum of squares, sum(n * (piece mean - mean)^2), is computed from covariances. This
    takes one pass and, unlike subtracting raw squares, is numerically stable when the variance is tiny
    relative to the mean. Constant values give exactly 0, so scaling never amplifies rounding error.
    """
    n, total = f"n_{name}", f"sum_{name}"
    piece_mean = f"try_divide({total}, {n})"
    mean = f"try_divide(sum({total}), sum({n}))"
    ss_between = f"count({piece_mean}) * (covar_pop({total}, {piece_mean}) - {mean} * covar_pop({n}, {piece_mean}))"
    ss_total = f"IF(min(min_{name}) = max(max_{name}), 0, sum(squares_{name}) + greatest({ss_between}, 0))"
    return [
        f"{mean} AS mean_{name}",
        f"max(max_{name}) AS max_{name}",
        f"CASE WHEN sum({n}) > 1 THEN sqrt({ss_total} / (sum({n}) - 1)) END AS std_{name}",
    ]

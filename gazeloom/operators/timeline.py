"""Skew-resistant window functions over preceding rows.

``Window.partitionBy(keys)`` sends each group to a single task, and an unpartitioned window sends
the whole table to one task. A :class:`Timeline` checks group sizes first. If a group is too large,
it range-partitions the rows into slices, evaluates the window within each slice and propagates
state between slices through one carry row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from gazeloom.runtime import checkpoint, get_group_limit, repartition_by_keys

SLICE = "_slice"
MAX_SLICES = 50_000
# Row width assumed when sizing partitions, so that wider rows are spread over more tasks.
COLUMNS_PER_ROW = 8
_GLOBAL_GROUP_KEY = "_everything"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within groups. The ``_slice`` column splits each group into contiguous ranges."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str | Column, ...]
    n_slices: int
    n_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        has_copies: bool = False,
    ) -> Timeline:
        """Build a timeline from ``df``, which is scanned repeatedly and should be cheap or checkpointed.

        Keys must not be null; without keys, all rows form one group. Set ``has_copies`` if rows can
        tie on both ``keys`` and ``order_by``, so that large sets of duplicates are also split across slices.
        """
        if SLICE in df.columns:
            raise ValueError(f"The column name {SLICE} is reserved.")
        keys, order_by = tuple(keys), tuple(order_by)
        n_rows = df.count()
        limit = get_group_limit(df.sparkSession)
        if n_rows <= limit and not keys:
            return cls(
                df.coalesce(1).withColumn(SLICE, spark_partition_id()),
                keys,
                order_by,
                1,
                n_rows,
            )
        if n_rows <= limit:
            return cls(df.withColumn(SLICE, lit(0)), keys, order_by, 1, n_rows)
        if keys and df.groupBy(*keys).count().where(col("count") > limit).isEmpty():
            width_factor = math.ceil(len(df.columns) / COLUMNS_PER_ROW)
            return cls(
                repartition_by_keys(df, keys, width_factor * n_rows).withColumn(
                    SLICE, lit(0)
                ),
                keys,
                order_by,
                1,
                n_rows,
            )

        n_slices = min(math.ceil(n_rows / limit), MAX_SLICES)
        range_columns = [*keys, *order_by]
        if has_copies:
            df = checkpoint(df.withColumn("_copy", monotonically_increasing_id()))
            range_columns.append("_copy")
        partitioned_df = df.repartitionByRange(n_slices, *range_columns).drop("_copy")
        # Range bounds come from a random sample, so checkpoint to keep slice assignments stable.
        sliced_df = checkpoint(
            partitioned_df.withColumns(
                {SLICE: spark_partition_id(), _GLOBAL_GROUP_KEY: lit(0)}
            )
        )
        return cls(sliced_df, keys or (_GLOBAL_GROUP_KEY,), order_by, n_slices, n_rows)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal partitioning columns."""
        return self.sliced.drop(SLICE, _GLOBAL_GROUP_KEY)

    def previous(self, **values: Column) -> Timeline:
        """Add each expression's last non-null value over the group's preceding rows."""

        def last_non_null(value: Column) -> Column:
            return last(value, ignorenulls=True)

        def aggregate_slices() -> DataFrame:
            running_window = self._window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            is_last_row = lead(SLICE).over(self._window()).isNull().alias("_is_end")
            forward_filled = [
                last_non_null(value).over(running_window).alias(name)
                for name, value in values.items()
            ]
            return (
                self._one_task_per_slice()
                .select(*self.keys, SLICE, *forward_filled, is_last_row)
                .where("_is_end")
            )

        return self._look_back(values, last_non_null, aggregate_slices, coalesce)

    def total_before(self, **values: Column) -> Timeline:
        """Add each expression's running total over the group's preceding rows, or 0 if there are none."""

        def aggregate_slices() -> DataFrame:
            totals = [F.sum(value).alias(name) for name, value in values.items()]
            return self.sliced.groupBy(*self.keys, SLICE).agg(*totals)

        return self._look_back(
            values,
            F.sum,
            aggregate_slices,
            lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        )

    def numbered(self, name: str) -> DataFrame:
        """Return the rows with a consecutive, 1-based bigint row number within each group."""
        return self.total_before(**{name: lit(1)}).rows.withColumn(name, col(name) + 1)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def _one_task_per_slice(self) -> DataFrame:
        return self.sliced.repartitionById(self.n_slices, col(SLICE))

    def _look_back(
        self,
        inputs: Mapping[str, Column],
        agg_func: Callable[[Column], Column],
        aggregate_slices: Callable[[], DataFrame],
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Aggregate each input over the slice's preceding rows and combine it with the carry from earlier slices.

        ``aggregate_slices`` returns the inputs aggregated to one row per group and slice.
        """
        preceding_rows = self._window().rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: agg_func(value).over(preceding_rows) for name, value in inputs.items()
        }
        if self.n_slices == 1:
            new_columns = {
                name: combine(local_aggs[name], lit(None)) for name in inputs
            }
            return replace(self, sliced=self.sliced.withColumns(new_columns))

        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = struct(
            *[agg_func(col(name)).over(preceding_slices).alias(name) for name in inputs]
        )
        carry = when(row_number().over(group_window) > 1, prefix_aggs).alias("_carry")
        carry_df = (
            aggregate_slices()
            .select(*self.keys, SLICE, carry)
            .where("_carry IS NOT NULL")
        )
        # Safe to broadcast: at most one group spans each slice boundary, so there are fewer than MAX_SLICES rows.
        joined_df = self._one_task_per_slice().join(
            broadcast(carry_df), [*self.keys, SLICE], "left"
        )
        new_columns = {
            name: combine(local_aggs[name], col("_carry")[name]) for name in inputs
        }
        return replace(
            self,
            sliced=joined_df.withColumns(new_columns).select(
                *self.sliced.columns, *inputs
            ),
        )


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[str | Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number, per group or over the whole table."""
    return Timeline.of(df, keys, order_by).numbered(name)

"""Row-level sequence operators for tables too large to range-partition.

Each sequence is split into *chunks*: bounded ranges of consecutive rows whose key can be
derived from the row alone, such as "lines 0 to 16383 of this file". Rows are shuffled only by
chunk, regardless of sequence length. Only one or two rows per chunk are passed to a
:class:`~gazeloom.operators.timeline.Timeline`, which links adjacent chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    max_by,
    row_number,
    struct,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from gazeloom.operators.timeline import Timeline
from gazeloom.runtime import checkpoint, repartition_by_keys


@dataclass(frozen=True)
class SequenceLayout:
    """The columns that partition and order a table's rows into sequences.

    ``keys`` identify the sequence and must not be null; with no keys, all rows form one sequence.
    ``piece`` identifies and orders the chunks of a sequence, and ``place`` orders the rows within a chunk.
    """

    keys: tuple[str, ...]
    piece: tuple[str, ...]
    place: tuple[str | Column, ...]

    @property
    def piece_key(self) -> list[str]:
        """The columns that uniquely identify a chunk across the table."""
        return [*self.keys, *self.piece]

    def gather(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Repartition by chunk so that per-chunk windows and aggregations need no further shuffle.

        The partition count is based on ``n_rows``, the row count or a bound on it. If omitted, ``df`` is counted.
        """
        return repartition_by_keys(
            df, self.piece_key, df.count() if n_rows is None else n_rows
        )

    def window(self) -> WindowSpec:
        """Return a window partitioned by chunk and ordered by row position."""
        return Window.partitionBy(*self.piece_key).orderBy(*self.place)

    def timeline(self, chunks_df: DataFrame) -> Timeline:
        """Build a timeline from a DataFrame with one row per chunk."""
        return Timeline.of(chunks_df, self.keys, self.piece)


def get_chunk_last_rows(
    df: DataFrame, layout: SequenceLayout, columns: Sequence[str]
) -> DataFrame:
    """Return the position and the given ``columns`` of each chunk's last row, checkpointed."""
    (order_col,) = layout.place
    last_values = [
        max_by(name, order_col).alias(name) for name in (order_col, *columns)
    ]
    if not all(
        isinstance(df.schema[name].dataType, NumericType | BooleanType)
        for name in columns
    ):
        # Spark uses a sort aggregate for variable-width values. Repartition to avoid sorting a whole input split.
        df = layout.gather(df)
    return checkpoint(df.groupBy(*layout.piece_key).agg(*last_values))


def with_previous(
    df: DataFrame,
    layout: SequenceLayout,
    columns: Mapping[str, Column],
    last_rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` and ``previous``, a struct of their lagged values that is null on a sequence's first row.

    Pass ``last_rows``, the result of :func:`get_chunk_last_rows` for those columns, if it is
    already available or cheaper to compute separately.
    """
    if last_rows is None:
        last_rows = get_chunk_last_rows(
            df.withColumns(dict(columns)), layout, list(columns)
        )
    carryover_df = (
        layout.timeline(last_rows).previous(_handed_over=struct(*columns)).rows
    )
    extended_df = layout.gather(df).withColumns(dict(columns))
    return (
        extended_df.withColumn("previous", lag(struct(*columns)).over(layout.window()))
        .join(
            carryover_df.where("_handed_over IS NOT NULL").drop(
                *columns, *layout.place
            ),
            layout.piece_key,
            "left",
        )
        .select(
            *extended_df.columns, coalesce("previous", "_handed_over").alias("previous")
        )
    )


def with_row_number(
    df: DataFrame, layout: SequenceLayout, output_col: str
) -> DataFrame:
    """Number the rows of each sequence from 1, without gaps."""
    chunk_sizes = checkpoint(df.groupBy(*layout.piece_key).count())
    offsets = (
        layout.timeline(chunk_sizes)
        .total_before(_offset=col("count"))
        .rows.where("_offset > 0")
        .drop("count")
    )
    return (
        layout.gather(df, chunk_sizes.select(zeroifnull(F.sum("count"))).first()[0])
        .withColumn(output_col, row_number().over(layout.window()))
        .join(offsets, layout.piece_key, "left")
        .select(
            *df.columns, (col(output_col) + zeroifnull("_offset")).alias(output_col)
        )
    )

"""Find maximal runs of consecutive rows with the same state (gaps and islands).

Runs are first detected within each chunk. A run that touches neither chunk boundary is already
complete, so at most two fragments per chunk have to be merged with their neighbours.

Each run is represented by its first row, with ``n_rows`` and ``last_place`` added. Null is
treated as a distinct state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from gazeloom.operators.pieces import SequenceLayout
from gazeloom.operators.timeline import Timeline
from gazeloom.runtime import checkpoint


def get_run_fragments(
    df: DataFrame, layout: SequenceLayout, state_col: str
) -> DataFrame:
    """Return the runs within each chunk, flagged with ``opens_piece`` (first run) and ``at_edge`` (first or last)."""
    (order_col,) = layout.place
    chunk_window = layout.window()
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "_index": row_number().over(chunk_window),
            "_changed": ~col(state_col).eqNullSafe(lag(state_col).over(chunk_window)),
            "_place_before": lag(order_col).over(chunk_window),
            "_end_index": count("*").over(full_chunk_window) + 1,
            "_end_place": F.max(order_col).over(full_chunk_window),
        }
    ).where("_index = 1 OR _changed")
    next_start = lead("_index").over(chunk_window)
    is_chunk_start = col("_index") == 1
    return run_starts.select(
        *df.columns,
        (coalesce(next_start, "_end_index") - col("_index")).alias("n_rows"),
        coalesce(lead("_place_before").over(chunk_window), "_end_place").alias(
            "last_place"
        ),
        is_chunk_start.alias("opens_piece"),
        (is_chunk_start | next_start.isNull()).alias("at_edge"),
    )


def filter_interior_runs(fragments: DataFrame) -> DataFrame:
    """Return the fragments that touch no chunk boundary and are therefore complete runs."""
    return fragments.where("NOT at_edge").drop("opens_piece", "at_edge")


def edge_runs(
    fragments: DataFrame, layout: SequenceLayout, state_col: str
) -> DataFrame:
    """Build complete runs from the fragments at chunk boundaries, merging adjacent ones with the same state."""
    edge_fragments = fragments.where("at_edge")
    order_cols = [*layout.piece, *layout.place]
    continues_run = expr(
        f"opens_piece AND _before IS NOT NULL AND _before.`{state_col}` <=> `{state_col}`"
    )
    starts_run = (~continues_run).cast("int")
    timeline = Timeline.of(edge_fragments, layout.keys, order_cols).previous(
        _before=struct(state_col)
    )
    numbered_df = timeline.total_before(_runs_before=starts_run).rows
    excluded_cols = {
        *layout.keys,
        *order_cols,
        "n_rows",
        "last_place",
        "opens_piece",
        "at_edge",
    }
    first_row = struct(
        *order_cols,
        *[name for name in edge_fragments.columns if name not in excluded_cols],
    )
    return (
        numbered_df.groupBy(
            *layout.keys, (col("_runs_before") + starts_run).alias("_run")
        )
        .agg(
            F.min(first_row).alias("_first"),
            F.sum("n_rows").alias("n_rows"),
            F.max("last_place").alias("last_place"),
        )
        .select(*layout.keys, "_first.*", "n_rows", "last_place")
    )


def runs(df: DataFrame, layout: SequenceLayout, state_col: str) -> DataFrame:
    """Return all runs whose state is not null."""
    has_state = col(state_col).isNotNull()
    fragments = checkpoint(
        get_run_fragments(layout.gather(df), layout, state_col).where(
            has_state | col("at_edge")
        )
    )
    return (
        filter_interior_runs(fragments)
        .unionByName(edge_runs(fragments, layout, state_col))
        .where(has_state)
    )

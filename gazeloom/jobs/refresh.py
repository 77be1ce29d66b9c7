"""Incremental refresh of a stored feature table as export files arrive, one batch per calendar month."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, collect_set, expr, trunc

from gazeloom.features.order import (
    PER_RECORDING,
    CHUNK_ROWS,
    with_chunk_columns,
    has_recording_key,
)
from gazeloom.features.recordings import feature_steps, merge_summaries
from gazeloom.names import FEATURES, FIXATION_FEATURES, PUPIL_FEATURES, RECORDING
from gazeloom.operators.pieces import SequenceLayout
from gazeloom.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    checkpoint,
    create_empty_df,
    create_small_df,
    tuned,
    work_files,
    checkpoint_to_parquet,
)
from gazeloom.sources.growing import UpsertTable
from gazeloom.sources.store import VersionedTable

FEATURE_SCHEMA = ", ".join(
    [
        "participant string, recording string",
        *[f"{name} double" for name in (*PUPIL_FEATURES, *FIXATION_FEATURES)],
        "saccade_count bigint, n_batches bigint, last_exported_at timestamp_ntz",
    ]
)


class FeatureRefresh:
    """Incrementally maintains the feature table for an append-only sample table.

    The output directory stores a summary of each recording chunk alongside the features. A batch
    reads only its own month's samples, and late-arriving files are merged into the stored summaries,
    so a recording's earlier samples are not rescanned, regardless of its length.

    ``finished_batches`` records each month's row count after its changes are written. Reapplying a
    month is a no-op unless it has new rows, so an interrupted batch can safely be retried.
    """

    def __init__(self, samples: DataFrame, output_dir: str) -> None:
        self.samples = samples
        self.pieces = with_chunk_columns(samples.where(has_recording_key()), CHUNK_ROWS)
        self.steps = feature_steps()
        self.summaries = UpsertTable(
            samples.sparkSession,
            f"{output_dir}/piece_summaries",
            PER_RECORDING.piece_key,
        )
        self.features = UpsertTable(
            samples.sparkSession, f"{output_dir}/features", RECORDING
        )
        self.batches = VersionedTable(
            samples.sparkSession, f"{output_dir}/finished_batches"
        )

    def finished_months(self) -> list[datetime.date]:
        """Return the committed months, oldest first."""
        return sorted(self._finished_sizes())

    def catch_up(self, before: datetime.date = datetime.date.max) -> DataFrame:
        """Process the months with new rows that start before the given date, and return the feature table."""
        self._apply_where(_export_month() < before)
        return self.result()

    def apply(self, *months: datetime.date) -> None:
        """Upsert the given months' recordings, skipping up-to-date months. New months must be applied in order."""
        committed, months = self.finished_months(), [
            month.replace(day=1) for month in months
        ]
        if committed and (
            out_of_order := [
                month
                for month in months
                if month < committed[-1] and month not in committed
            ]
        ):
            raise ValueError(
                f"The batch of {out_of_order[0]:%Y-%m} cannot follow that of {committed[-1]:%Y-%m}."
            )
        self._apply_where(_export_month().isin(months))

    def result(self) -> DataFrame:
        """Return the stored features, with each recording's batch count and latest export time."""
        if not self.features.runs:
            return create_empty_df(self.samples.sparkSession, FEATURE_SCHEMA)
        return self.features.current()

    def _finished_sizes(self) -> dict[datetime.date, int]:
        return dict(self.batches.latest().collect()) if self.batches.versions else {}

    @work_files()
    def _apply_where(self, condition: Column) -> None:
        """Summarise all pending months in one scan, then commit each month separately, oldest first."""
        row_counts = dict(
            self.samples.where(condition).groupBy(_export_month()).count().collect()
        )
        committed_counts = self._finished_sizes()
        pending = sorted(
            month
            for month, n_rows in row_counts.items()
            if committed_counts.get(month) != n_rows
        )
        if not pending:
            return
        monthly_layout = replace(PER_RECORDING, piece=(*PER_RECORDING.piece, "month"))
        backlog = self.pieces.where(
            _is_in_or_after_month(pending[0]) & _is_in_or_before_month(pending[-1])
        ).withColumn("month", _export_month())
        backlog = monthly_layout.gather(
            backlog.where(col("month").isin(pending)),
            sum(row_counts[month] for month in pending),
        )
        # Each chunk here has a single month. Aggregating it instead would make Spark sort all samples a second time.
        summaries = self._summarise(
            backlog, monthly_layout, array_compact(array("month"))
        )
        with tuned(self.samples.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            new_summaries = checkpoint_to_parquet(summaries.drop("month"))
        for month in pending:
            committed_counts[month] = row_counts[month]
            self._commit(
                new_summaries.where(
                    _is_in_or_after_month(month) & _is_in_or_before_month(month)
                ),
                max(committed_counts),
            )
            commit_log = [
                {"month": batch_month, "n_rows": n_rows}
                for batch_month, n_rows in committed_counts.items()
            ]
            self.batches.publish(
                create_small_df(
                    self.samples.sparkSession, commit_log, "month date, n_rows bigint"
                )
            )

    @work_files()
    def _commit(self, new_summaries: DataFrame, latest_month: datetime.date) -> None:
        self.summaries.write(
            self.summaries.next_version(),
            self._changed_pieces(new_summaries, latest_month),
        )
        summaries = checkpoint(
            self.summaries.current(new_summaries.select(*RECORDING).distinct())
        )
        extra_aggs = [
            expr(
                "CAST(size(array_distinct(flatten(collect_set(months)))) AS BIGINT) AS n_batches"
            ),
            F.max("exported_at").alias("last_exported_at"),
        ]
        merged = merge_summaries(summaries, self.steps, PER_RECORDING, extra_aggs)
        updates = merged.select(*RECORDING, *FEATURES, "n_batches", "last_exported_at")
        self.features.write(self.features.next_version(), updates)

    def _summarise(
        self, chunked_samples: DataFrame, layout: SequenceLayout, months: Column
    ) -> DataFrame:
        extra_aggs = [F.max("exported_at").alias("exported_at"), months.alias("months")]
        return self.steps.summarise(chunked_samples, layout, extra_aggs)

    def _changed_pieces(
        self, new_summaries: DataFrame, latest_month: datetime.date
    ) -> DataFrame:
        chunk_key = PER_RECORDING.piece_key
        if (
            not self.summaries.runs
            or (
                stale_summaries := self.summaries.current(
                    new_summaries.select(chunk_key)
                )
            ).isEmpty()
        ):
            return new_summaries
        # A file that arrives in parts adds rows to existing chunks, so their summaries must be recomputed.
        affected_samples = self.pieces.where(_is_in_or_before_month(latest_month)).join(
            stale_summaries, chunk_key, "left_semi"
        )
        recomputed = self._summarise(
            PER_RECORDING.gather(affected_samples),
            PER_RECORDING,
            collect_set(_export_month()),
        )
        return new_summaries.join(stale_summaries, chunk_key, "left_anti").unionByName(
            recomputed
        )


def _export_month() -> Column:
    return trunc(col("exported_at").cast("date"), "month")


def _is_in_or_after_month(month: datetime.date) -> Column:
    return expr(f"exported_at >= TIMESTAMP_NTZ '{month}'")


def _is_in_or_before_month(month: datetime.date) -> Column:
    return expr(f"exported_at < TIMESTAMP_NTZ '{month}' + INTERVAL 1 MONTH")

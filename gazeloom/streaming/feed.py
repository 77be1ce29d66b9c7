"""Streaming jobs over the live sample feed, which contains late, out-of-order and duplicate samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from gazeloom.features.fixations import fixation_state, finite_duration
from gazeloom.features.order import has_recording_key
from gazeloom.features.pupil import DIAMETERS, clean_diameters, is_complete
from gazeloom.features.recordings import feature_steps, merge_summaries
from gazeloom.functions.gaze import diameter
from gazeloom.jobs.training import load_model, with_predictions
from gazeloom.names import FEATURES, RECORDING
from gazeloom.operators.lookup import lookup_join
from gazeloom.operators.runs import edge_runs, filter_interior_runs, get_run_fragments
from gazeloom.runtime import checkpoint
from gazeloom.sources.growing import AppendOnlyTable, UpsertTable
from gazeloom.streaming.job import StreamJob, read_file_stream
from gazeloom.streaming.sample_log import (
    STREAM_RECORDING_LAYOUT,
    IDS_PER_CHUNK,
    SampleLog,
)

LATE_AFTER_SECONDS = 10
FEED_SCHEMA = (
    "sample_id bigint, received_at timestamp_ntz, participant string, recording string, sampled_at timestamp_ntz,"
    " pupil_right string, pupil_left string, movement_type string, duration double"
)


def read_feed_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the Parquet sample files arriving in ``feed_dir`` as a streaming DataFrame."""
    return read_file_stream(spark, feed_dir, "parquet", FEED_SCHEMA)


class FeedJob(StreamJob):
    """Base class for jobs that deduplicate incoming samples through a :class:`SampleLog`."""

    def __init__(
        self, spark: SparkSession, folder: str, piece_ids: int = IDS_PER_CHUNK
    ) -> None:
        super().__init__(spark, folder)
        self.log = SampleLog(spark, folder, piece_ids)


class LivePupils(FeedJob):
    """Appends cleaned samples to ``clean_samples``, and incomplete ones to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, piece_ids: int = IDS_PER_CHUNK
    ) -> None:
        super().__init__(spark, folder, piece_ids)
        chunk_index = F.expr(f"sample_id DIV {piece_ids}")
        self.cleaned = AppendOnlyTable(spark, f"{folder}/clean_samples", chunk_index)
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine", chunk_index)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_samples = self.log.admit(batch_df, batch_id)
        self.cleaned.append(
            batch_id, lambda: clean_diameters(new_samples, ["sample_id", "sampled_at"])
        )
        self.quarantine.append(
            batch_id, lambda: new_samples.where(~is_complete()).select(batch_df.columns)
        )

    def result(self) -> DataFrame:
        return self.cleaned.current().select(
            "sample_id", *RECORDING, "sampled_at", *DIAMETERS
        )


class LiveTrackingLoss(FeedJob):
    """Incrementally counts unusable and late samples per recording and minute."""

    def __init__(
        self, spark: SparkSession, folder: str, piece_ids: int = IDS_PER_CHUNK
    ) -> None:
        super().__init__(spark, folder, piece_ids)
        self.minutes = UpsertTable(
            spark, f"{folder}/minutes", (*RECORDING, "minute_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_samples = self.log.admit(batch_df, batch_id)
        self.minutes.upsert(batch_id, lambda: self._updated_minutes(new_samples))

    def result(self) -> DataFrame:
        loss_share = "n_unusable / n_samples AS loss_share"
        return self.minutes.current().selectExpr(
            *self.minutes.keys, "n_samples", "n_unusable", loss_share, "n_late"
        )

    def _updated_minutes(self, new_samples: DataFrame) -> DataFrame:
        right, left = (diameter(col(name)) for name in DIAMETERS)
        # Avoid date_trunc: it converts through the session time zone, which has daylight saving gaps.
        minute_start = F.expr(
            "sampled_at - make_dt_interval(0, 0, 0, extract(SECOND FROM sampled_at)) AS minute_start"
        )
        agg_exprs = {
            "n_samples": count("*"),
            "n_unusable": count_if(right.isNull() | left.isNull()),
            "n_late": F.expr(
                f"count_if(received_at > sampled_at + INTERVAL {LATE_AFTER_SECONDS} SECONDS)"
            ),
        }
        valid_df = new_samples.where(
            has_recording_key() & col("sampled_at").isNotNull()
        )
        counts = valid_df.groupBy(*RECORDING, minute_start).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        if not self.minutes.runs:
            return counts
        existing_counts = self.minutes.current(counts.select(*self.minutes.keys))
        sum_exprs = [F.sum(name).alias(name) for name in agg_exprs]
        return (
            counts.unionByName(existing_counts)
            .groupBy(*self.minutes.keys)
            .agg(*sum_exprs)
        )


class LiveFixations(FeedJob):
    """Maintains each recording's fixations, updating those that late samples split or shift.

    ``fragments`` stores the runs within each chunk. ``edge_runs`` stores the runs at chunk boundaries,
    merged per recording. A batch recomputes only the affected chunks and their recordings' boundary runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, piece_ids: int = IDS_PER_CHUNK
    ) -> None:
        super().__init__(spark, folder, piece_ids)
        self.fragments = UpsertTable(
            spark, f"{folder}/fragments", STREAM_RECORDING_LAYOUT.piece_key
        )
        self.edge_runs = UpsertTable(
            spark, f"{folder}/edge_runs", STREAM_RECORDING_LAYOUT.piece_key
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_samples = self.log.admit(batch_df, batch_id)
        self.fragments.upsert(batch_id, lambda: self._fragments(new_samples))
        self.edge_runs.upsert(batch_id, lambda: self._edge_runs(new_samples))

    def result(self) -> DataFrame:
        interior_runs = filter_interior_runs(self.fragments.current()).withColumn(
            "is_open", lit(False)
        )
        return (
            interior_runs.unionByName(self.edge_runs.current())
            .where("fixating")
            .selectExpr(
                "sample_id AS first_sample_id",
                *RECORDING,
                "last_place AS last_sample_id",
                "n_rows AS n_samples",
                "duration",
                "is_open",
            )
        )

    def _fragments(self, new_samples: DataFrame) -> DataFrame:
        samples = self.log.whole_pieces(new_samples)
        states = samples.select(
            *STREAM_RECORDING_LAYOUT.piece_key,
            "sample_id",
            fixation_state(),
            finite_duration(),
        )
        return get_run_fragments(states, STREAM_RECORDING_LAYOUT, "fixating").where(
            "fixating OR at_edge"
        )

    def _edge_runs(self, new_samples: DataFrame) -> DataFrame:
        edge_fragments = checkpoint(
            self.fragments.current(new_samples.select(*RECORDING).distinct()).where(
                "at_edge"
            )
        )
        recording_ends = edge_fragments.groupBy(*RECORDING).agg(
            F.max("last_place").alias("end")
        )
        joined = lookup_join(
            edge_runs(edge_fragments, STREAM_RECORDING_LAYOUT, "fixating").where(
                "fixating"
            ),
            recording_ends,
            RECORDING,
        )
        fixations = joined.withColumn("is_open", F.expr("last_place = end")).drop("end")
        # Emit a tombstone per chunk so the upsert clears stale fixations even if none starts in that chunk any more.
        tombstones = edge_fragments.where("opens_piece").select(
            STREAM_RECORDING_LAYOUT.piece_key
        )
        return fixations.unionByName(tombstones, allowMissingColumns=True)


class LiveFeatures(FeedJob):
    """Maintains each recording's fifteen ``features``. A batch re-aggregates only the affected chunks."""

    def __init__(
        self, spark: SparkSession, folder: str, piece_ids: int = IDS_PER_CHUNK
    ) -> None:
        super().__init__(spark, folder, piece_ids)
        self.steps = feature_steps()
        self.summaries = UpsertTable(
            spark, f"{folder}/piece_summaries", STREAM_RECORDING_LAYOUT.piece_key
        )
        self.features = UpsertTable(spark, f"{folder}/features", RECORDING)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_samples = self.log.admit(batch_df, batch_id)
        self.summaries.upsert(
            batch_id,
            lambda: self.steps.summarise(
                self.log.whole_pieces(new_samples), STREAM_RECORDING_LAYOUT
            ),
        )
        self.features.upsert(batch_id, lambda: self._changed_recordings(new_samples))

    def result(self) -> DataFrame:
        return self.features.current()

    def _changed_recordings(self, new_samples: DataFrame) -> DataFrame:
        summaries = checkpoint(
            self.summaries.current(new_samples.select(*RECORDING).distinct())
        )
        merged = merge_summaries(summaries, self.steps, STREAM_RECORDING_LAYOUT)
        return merged.selectExpr(*RECORDING, "n_rows AS n_samples", *FEATURES)


class ScoringJob(LiveFeatures):
    """Scores each recording with the model in ``model_dir`` and stores the ``prediction`` with its features.

    The model is loaded at job startup. A newer model applies only to recordings that change afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_dir: str,
        piece_ids: int = IDS_PER_CHUNK,
    ) -> None:
        super().__init__(spark, folder, piece_ids)
        self.model = load_model(spark, model_dir)

    def result(self) -> DataFrame:
        return super().result().select(*RECORDING, "n_samples", "prediction")

    def _changed_recordings(self, new_samples: DataFrame) -> DataFrame:
        return with_predictions(super()._changed_recordings(new_samples), self.model)

"""Append-only log of live samples, deduplicated across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gazeloom.features.order import has_recording_key
from gazeloom.names import RECORDING
from gazeloom.operators.pieces import SequenceLayout
from gazeloom.sources.growing import AppendOnlyTable

STREAM_RECORDING_LAYOUT = SequenceLayout(
    keys=RECORDING, piece=("piece_no",), place=("sample_id",)
)
IDS_PER_CHUNK = 4_096


class SampleLog:
    """Stores samples keyed by ``sample_id``. ``piece_no`` identifies each chunk of ``piece_ids`` consecutive ids.

    The log is clustered by chunk, so a batch can skip data in unaffected chunks. ``piece_ids`` must
    not change for an existing folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, piece_ids: int = IDS_PER_CHUNK
    ) -> None:
        self.table = AppendOnlyTable(spark, f"{folder}/sample_log", col("piece_no"))
        self.piece_ids = piece_ids

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the samples not seen in any earlier batch."""
        return self.table.append(batch_id, lambda: self._unseen(batch_df))

    def whole_pieces(self, new_samples: DataFrame) -> DataFrame:
        """Return all stored samples in the recording chunks affected by ``new_samples``."""
        return self.table.current(
            new_samples.where(has_recording_key())
            .select(STREAM_RECORDING_LAYOUT.piece_key)
            .distinct()
        )

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        incoming_df = batch_df.withColumn(
            "piece_no", expr(f"sample_id DIV {self.piece_ids}")
        )
        deduped_df = incoming_df.dropDuplicates(["sample_id"])
        if not self.table.runs:
            return deduped_df
        return deduped_df.join(
            self.table.current(incoming_df.select("piece_no").distinct()),
            "sample_id",
            "left_anti",
        )

"""Sample sort order: test cohort files first, then by file name and row number. Timestamps are not used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, row_number

from gazeloom.functions.gaze import cohort_from_file_name, is_test_file
from gazeloom.names import RECORDING, SAMPLE
from gazeloom.operators.pieces import SequenceLayout
from gazeloom.runtime import checkpoint, get_group_limit

CHUNK_ROWS = 16_384

FILE_ORDER = ("is_control", "file_name")
PER_RECORDING = SequenceLayout(
    keys=RECORDING, piece=(*FILE_ORDER, "piece_no"), place=("row_in_file",)
)
WHOLE_STUDY = SequenceLayout(
    keys=(), piece=PER_RECORDING.piece, place=PER_RECORDING.place
)


def has_recording_key() -> Column:
    """Return whether both recording key columns, ``participant`` and ``recording``, are non-null."""
    return expr("participant IS NOT NULL AND recording IS NOT NULL")


def with_file_order(samples: DataFrame) -> DataFrame:
    """Add ``is_control``, which forms the file sort key together with ``file_name``."""
    return samples.withColumn("is_control", ~is_test_file(col("file_name")))


def with_chunk_columns(samples: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Add the chunk columns required by :data:`PER_RECORDING` and :data:`WHOLE_STUDY`."""
    chunk_rows = chunk_rows or min(CHUNK_ROWS, get_group_limit(samples.sparkSession))
    return with_file_order(samples).withColumn(
        "piece_no", expr(f"row_in_file DIV {chunk_rows}")
    )


def number_samples(samples: DataFrame) -> DataFrame:
    """Return each sample's cohort, file rank and global row number in sample order."""
    chunked = with_chunk_columns(samples.select(*SAMPLE))
    chunk_sizes = checkpoint(chunked.groupBy(*WHOLE_STUDY.piece).count())
    is_new_file = expr("CAST(NOT file_name <=> file_before AS INT)")
    offsets = (
        WHOLE_STUDY.timeline(chunk_sizes)
        .previous(file_before=col("file_name"))
        .total_before(samples_before=col("count"), files_before=is_new_file)
        .rows.select(
            *WHOLE_STUDY.piece,
            "samples_before",
            (col("files_before") + is_new_file).alias("file_rank"),
        )
    )
    return (
        WHOLE_STUDY.gather(chunked)
        .withColumn("row_in_piece", row_number().over(WHOLE_STUDY.window()))
        .join(offsets, WHOLE_STUDY.piece_key)
        .select(
            *SAMPLE,
            cohort_from_file_name(col("file_name")).alias("cohort"),
            "file_rank",
            expr("samples_before + row_in_piece AS sample_no"),
        )
    )

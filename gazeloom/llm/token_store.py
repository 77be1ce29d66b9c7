"""Store a corpus as a single stream of token ids, with random access to any token.

``segments/`` holds the stream in ascending ``doc_id`` order, one file per range partition. Each segment
contains a few whole documents encoded as directly addressable codes. Segments are stored in uncompressed
Parquet so that Spark can commit them safely to any file system. ``index/`` records each segment's start
offset in the stream; it is written last, and a store without it cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazeloom.llm import direct_codes
from gazeloom.llm.corpus import select_id_and_text
from gazeloom.llm.direct_codes import DEFAULT_WIDTHS, LEVEL_TYPE, Level
from gazeloom.llm.subwords import ID_DTYPE, encode_batches, broadcast_encoder
from gazeloom.llm.tasks import flatten, sliced, unflatten
from gazeloom.operators.lookup import lookup_join
from gazeloom.operators.timeline import Timeline

SEGMENT_TOKENS = 1 << 16
_CONTENT_SCHEMA = f"n_tokens long, doc_ids array<long>, doc_bounds array<long>, levels array<{LEVEL_TYPE}>"
_INDEX_SCHEMA = "segment long, n_tokens long, start long"
# Keep row groups small, since readers load a whole row group of segments into memory.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}


def _levels(serialized_levels: pa.ListScalar) -> list[Level]:
    return [Level(**level) for level in serialized_levels.as_py()]


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token files in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        widths: Sequence[int] = DEFAULT_WIDTHS,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id``, and write a new store. Fails if the store already exists.

        A null or empty text yields only ``end_id``. Null document ids sort first, and rows with duplicate
        ids are all stored, ordered by text.
        """
        spark = docs.sparkSession
        encoder = broadcast_encoder(spark, tokenizer_path)
        schema = to_arrow_schema(StructType.fromDDL(_CONTENT_SCHEMA))

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in sliced(
                encode_batches(batches, encoder.get(), end_id),
                "ids",
                4 * segment_tokens,
            ):
                ids, offsets = flatten(batch["ids"], ID_DTYPE)
                levels = direct_codes.encode(ids, widths)
                yield pa.record_batch(
                    [[len(ids)], [batch["doc_id"].to_pylist()], [offsets], [levels]],
                    schema,
                )

        # Adding a text prefix to the key lets a skewed id span partitions while keeping the range bounds small.
        partitioned_df = select_id_and_text(docs).repartitionByRange(
            "doc_id", substring("text", 1, 64)
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
        segments_df = sorted_df.mapInArrow(encode_segments, _CONTENT_SCHEMA).withColumn(
            "segment", monotonically_increasing_id()
        )
        segments_df.write.options(**_FILE_OPTIONS).parquet(f"{folder}/segments")

        store = cls(spark, folder)
        segment_sizes = Timeline.of(
            store._segments().select("segment", "n_tokens"), [], ["segment"]
        )
        segment_sizes.total_before(start=col("n_tokens")).rows.write.parquet(
            f"{folder}/index"
        )
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and packed ``ids``."""

        def decode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, doc_bounds, levels in zip(*batch.columns):
                    offsets = doc_bounds.values.to_numpy()
                    ids = unflatten(direct_codes.decode(_levels(levels)), offsets)
                    columns = [
                        doc_ids.values,
                        start.as_py() + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        indexed_df = lookup_join(
            self._segments(), self._index().select("segment", "start"), ["segment"]
        )
        segments_df = indexed_df.select("start", "doc_ids", "doc_bounds", "levels")
        return segments_df.mapInArrow(
            decode_segments, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each distinct in-range position, without decoding whole segments."""

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, positions, levels in zip(*batch.columns):
                    ids = direct_codes.decode_at(
                        _levels(levels), positions.values.to_numpy() - start.as_py()
                    )
                    yield pa.record_batch(
                        {"position": positions.values, "token_id": ids}
                    )

        pages = expr(
            f"sequence(start div {SEGMENT_TOKENS}, (start + n_tokens - 1) div {SEGMENT_TOKENS})"
        )
        distinct_positions_df = positions_df.select(
            col("position").cast("long")
        ).distinct()
        requests_df = (
            distinct_positions_df.withColumn(
                "page", expr(f"position div {SEGMENT_TOKENS}")
            )
            .join(self._index().withColumn("page", explode(pages)), "page")
            .where("position >= start AND position < start + n_tokens")
            .groupBy("segment", "start")
            .agg(collect_list("position").alias("wanted"))
        )
        segments_df = (
            self._segments()
            .join(requests_df, "segment")
            .select("start", "wanted", "levels")
        )
        return segments_df.mapInArrow(lookup_tokens, "position long, token_id long")

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(f"segment long, {_CONTENT_SCHEMA}").parquet(
            f"{self.folder}/segments"
        )

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

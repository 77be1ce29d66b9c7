"""Exact deduplication of a document stream, using keyed state that never expires.

For each digest, the RocksDB state store holds the id of the first document seen and a *locator*: the file
path and row index of its text. Later documents with that digest are candidate duplicates. Their bytes are
compared with the first document's, read via the locator, so a hash collision never merges different texts.
The state is an aggregate, so partial aggregation reduces duplicates to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from gazeloom.llm.corpus import select_id_and_text, row_key, to_utf8_bytes
from gazeloom.operators.lookup import lookup_join
from gazeloom.runtime import (
    unique_folder_path,
    create_empty_df,
    tuned,
    checkpoint_to_parquet,
)
from gazeloom.sources.folders import escape_glob
from gazeloom.sources.growing import AppendOnlyTable
from gazeloom.streaming.job import StreamJob, read_file_stream

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Disable preallocation, which reserves megabytes of disk per state partition regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Without this, a one-off catch-up run leaves its state stores open on the executors during later jobs.
_UNLOAD_ON_COMMIT_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
COMPARISON_BUCKETS = 1_024
MAX_EXPLICIT_PATHS = 10_000
_FILE_SCHEMA = "doc_id long, text string"
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": True}
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LOG_SCHEMA = (
    f"row_key struct<doc_id: long, text_hash: long>, digest string, locator {_LOCATOR_TYPE},"
    f" first_id long, first_locator {_LOCATOR_TYPE}, other_bytes binary"
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(content, 256)


class ExactDedup(StreamJob):
    """Streaming job that deduplicates the Parquet data at ``input_path``, a file or an append-only directory.

    Input files must not be moved, modified or deleted. The ``sightings`` table logs each document along with
    the first document that had its digest. ``other_bytes`` holds its text in the rare case of a hash collision.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_path: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        super().__init__(spark, folder)
        self.inbox, self.digest = input_path, digest
        self.sightings = AppendOnlyTable(
            spark, f"{folder}/sightings", xxhash64("locator")
        )

    def catch_up(self, trigger_interval: str | None = None) -> None:
        """Process new files at ``trigger_interval`` (e.g. ``"1 minute"``) or, if omitted, until none remain."""
        documents = _with_locator(
            read_file_stream(
                self.spark, self.inbox, "parquet", _FILE_SCHEMA, **_FILE_LISTING_OPTIONS
            )
        )
        new_docs = documents.select(
            row_key().alias("row_key"),
            self.digest(to_utf8_bytes()).alias("digest"),
            "locator",
        )
        # The batch timestamp is stored in the offset log, so a replayed batch picks the same first documents.
        occurrence = struct(
            current_timestamp().alias("seen_at"), "row_key.doc_id", "locator"
        )
        by_digest = new_docs.withColumn("sighting", occurrence).groupBy("digest")
        state = by_digest.agg(
            F.min("sighting").alias("first"), count("*").alias("n_seen")
        )
        with tuned(
            self.spark,
            (
                ROCKSDB_STATE_CONF
                if trigger_interval
                else ROCKSDB_STATE_CONF | _UNLOAD_ON_COMMIT_CONF
            ),
        ):
            self.run(
                new_docs.unionByName(state, allowMissingColumns=True), trigger_interval
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's documents to the log. ``batch`` also contains the state rows for their digests."""
        batch = checkpoint_to_parquet(batch, self.spark)
        self.sightings.append(batch_id, lambda: self._checked(batch))

    def result(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key`` per processed document.

        Texts are compared bytewise, with null treated as empty. In each duplicate group, exactly one row with
        the largest id is marked ``kept``, even if that id repeats. A null id is kept only if all ids are null.
        """
        log = (
            self.sightings.current()
            if self.sightings.runs
            else create_empty_df(self.spark, _LOG_SCHEMA)
        )
        rows = log.withColumns(
            {
                "doc_id": col("row_key.doc_id"),
                "content": struct("first_locator", "other_bytes"),
            }
        )
        canonical_doc = F.max(struct("doc_id", "locator")).alias("keeper")
        groups = (
            rows.groupBy("content")
            .agg(canonical_doc, count("*").alias("size"))
            .where("size > 1")
        )
        return lookup_join(rows, groups, ["content"], "left").selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "keeper IS NULL OR keeper.locator = locator AS kept",
            "digest",
            "row_key",
        )

    def _checked(self, batch: DataFrame) -> DataFrame:
        new_docs = batch.where("n_seen IS NULL").drop("first", "n_seen")
        duplicate_digests = batch.where("n_seen > 1").select("digest", "first")
        log_entries = lookup_join(
            new_docs, duplicate_digests, ["digest"], "left"
        ).selectExpr(
            *new_docs.columns,
            "IF(first IS NULL, row_key.doc_id, first.doc_id) AS first_id",
            "coalesce(first.locator, locator) AS first_locator",
        )
        candidates = log_entries.where("locator != first_locator").select(
            "locator", "first_locator"
        )
        return log_entries.join(self._differing(candidates), "locator", "left")

    def _differing(self, candidates: DataFrame) -> DataFrame:
        """Return ``locator`` and ``other_bytes`` for candidates that differ from their digest's first document."""
        # Salt the join key to avoid skew. Each first text is replicated per salt, spreading comparisons across tasks.
        salt = pmod(xxhash64("locator"), lit(COMPARISON_BUCKETS)).alias("lane")
        salted = candidates.select(
            "first_locator",
            salt,
            explode(array("locator", "first_locator")).alias("locator"),
        )
        locators = checkpoint_to_parquet(
            salted.groupBy("locator", "first_locator").agg(
                collect_set("lane").alias("lanes")
            )
        )

        texts = _with_locator(self._files_holding(locators)).select(
            "locator", to_utf8_bytes().alias("text")
        )
        contents = checkpoint_to_parquet(
            lookup_join(texts, locators, ["locator"], is_stored=True)
        ).withColumn("lane", explode("lanes"))

        first_texts = contents.where("locator = first_locator").selectExpr(
            "first_locator", "lane", "text AS first_text"
        )
        text_pairs = contents.where("locator != first_locator").join(
            first_texts, ["first_locator", "lane"]
        )
        return text_pairs.where("text != first_text").selectExpr(
            "locator", "text AS other_bytes"
        )

    def _files_holding(self, locators: DataFrame) -> DataFrame:
        """Read the files referenced by ``locators``, or all input files if there are too many paths to filter on."""
        source_df = self.spark.read.load(
            escape_glob(self.inbox), "parquet", _FILE_SCHEMA, **_FILE_LISTING_OPTIONS
        )
        paths = [
            path
            for (path,) in locators.select("locator.file")
            .distinct()
            .take(MAX_EXPLICIT_PATHS + 1)
        ]
        return (
            source_df
            if len(paths) > MAX_EXPLICIT_PATHS
            else source_df.where(col("_metadata.file_path").isin(paths))
        )


def _with_locator(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator",
    )


def find_duplicate_groups_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Run a new :class:`ExactDedup` job directly on the files at ``path`` and return its result."""
    job = ExactDedup(spark, unique_folder_path(spark, "dedup"), path)
    job.catch_up()
    return job.result()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find duplicate groups in a DataFrame, first writing it to shared storage so that its rows have locators."""
    staging_path = unique_folder_path(docs.sparkSession, "documents")
    select_id_and_text(docs).write.parquet(staging_path)
    return find_duplicate_groups_in_files(docs.sparkSession, staging_path)

"""Test incremental tables: upserts across compactions, bounded directory counts and bucket pruning."""

import pytest
from pyspark.sql.functions import col, lit, pmod

from gazeloom.sources import growing
from gazeloom.sources.growing import AppendOnlyTable, UpsertTable
from tests.compare import assert_rows_equal


def never():
    raise AssertionError("A finished version was computed again.")


@pytest.mark.parametrize("limit", [1000, 1], ids=["one bucket", "many buckets"])
def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch, limit_groups, limit
):
    monkeypatch.setattr(growing, "FAN_IN", 2)
    limit_groups(limit)
    batches = [
        [("a", 1), ("a", 2), ("b", 3)],
        [("c", 4)],
        [("a", 5)],
        [],
        [("c", 6), ("c", 7)],
        [("d", 8)],
    ]
    expected = []
    for version, batch in enumerate(batches):
        table = UpsertTable(spark, str(tmp_path), ["key"])
        updates_df = spark.createDataFrame(batch, "key string, value int")
        table.upsert(version, updates_df.distinct)
        table.upsert(version, never)
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows_equal(table.current(), expected)
    assert_rows_equal(
        table.current(spark.createDataFrame([("c",)], "key string")),
        [("c", 6), ("c", 7)],
    )
    assert not any("version=0/" in path for path in table.current().inputFiles())


def test_directory_count_stays_bounded_over_fifty_batches(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), col("id"))
    for version in range(50):
        table.write(version, spark.range(version, version + 1, numPartitions=1))
        assert (
            len(table.runs) <= 13
            and len(list(tmp_path.glob("version=*/write=*"))) <= 21
        )
    assert len(list(tmp_path.iterdir())) <= 21
    reopened_table = AppendOnlyTable(spark, str(tmp_path), col("id"))
    assert_rows_equal(reopened_table.append(49, never), [(49,)])
    assert_rows_equal(reopened_table.current(), [(version,) for version in range(50)])


def test_single_recording_batch_reads_only_matching_bucket(
    spark, tmp_path, limit_groups
):
    limit_groups(100)
    key_columns = ["participant", "recording"]
    df = spark.range(1600).selectExpr(
        "string(id) AS participant", "'R' AS recording", "id AS value"
    )
    table = UpsertTable(spark, str(tmp_path), key_columns)
    lookup_key_df = df.where("value = 7").select(key_columns)
    table.write(0, df)
    (target_bucket,) = lookup_key_df.select(pmod(table.place, lit(16))).first()
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"bucket={target_bucket}"
    ]
    assert len({path.parent for path in other_bucket_files}) == 15
    for path in other_bucket_files:
        # Deliberately corrupt the other buckets so that reading any of them fails the test.
        path.write_bytes(b"not a table")
    table.upsert(
        1, lambda: table.current(lookup_key_df).withColumn("value", col("value") + 1)
    )
    assert_rows_equal(table.current(lookup_key_df), [("7", "R", 8)])

"""Tests that file-backed and database-backed tables behave consistently."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from feedlens.sources.database import DATABASE_CONF_PREFIX, Database
from feedlens.sources.tables import FileTable
from tests.comparing import assert_same_rows


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(spark, str(tmp_path / "database"))


@pytest.fixture(params=["folder", "partitioned folder", "database"])
def table(request, spark, tmp_path):
    if request.param == "database":
        return request.getfixturevalue("database").table("amounts")
    return FileTable(
        spark, str(tmp_path), ["key"] if "partitioned" in request.param else []
    )


@pytest.fixture
def amounts(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "key string, amount long"
    ).coalesce(2)


def test_append_is_idempotent_per_label(table, amounts):
    initial_rows = [("a", 1), ("a", 1), (None, None)]
    assert table.append(amounts(*initial_rows), "load-1")
    assert not table.append(amounts(("again", 0)), "load-1")
    assert table.append(amounts(("b", 2)), "1")
    assert table.commit_count() == 2
    assert_same_rows(table.read().collect(), [*initial_rows, ("b", 2)])
    assert table.last_commit().collect() == [("b", 2)]


def test_new_table_is_empty_with_expected_columns(table, amounts):
    table.create(amounts().schema)
    for df in (table.read(), table.last_commit(), table.newest("key")):
        assert (df.columns, df.collect()) == (["key", "amount"], [])


def test_failed_write_commits_nothing_and_can_be_retried(spark, table, amounts):
    table.append(amounts(("a", 1)))
    amount = when(col("id") < 99, col("id")).otherwise(raise_error(lit("disk full")))
    ids_df = spark.range(100, numPartitions=4)
    failing_df = ids_df.select(lit("b").alias("key"), amount.alias("amount"))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.append(failing_df, "load")
    assert table.read().collect() == [("a", 1)]
    table.append(amounts(("b", 2)), "load")
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 2)])


def test_upsert_writes_only_affected_keys(table, amounts):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table.upsert(amounts(("a", 1), (None, 10), ("b", 5)), ["key"], sum_by_key)
    table.upsert(amounts(("a", 2), (None, 20)), ["key"], sum_by_key)
    for _ in range(2):
        table.upsert(amounts(("a", 4), ("c", 7)), ["key"], sum_by_key, "third")
    assert_same_rows(
        table.newest("key").collect(), [("a", 7), (None, 30), ("b", 5), ("c", 7)]
    )
    assert_same_rows(table.last_commit().collect(), [("a", 7), ("c", 7)])


def test_upsert_reads_bounded_number_of_old_versions(table, amounts):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table.append(amounts(("untouched", 5)))
    for _ in range(9):
        table.upsert(amounts(("a", 1), ("b", 2)), ["key"], sum_by_key)
    assert_same_rows(
        table.newest("key").collect(), [("untouched", 5), ("a", 9), ("b", 18)]
    )
    assert table._since_compaction().count() <= 11 < table.history().count()


def test_append_rejects_schema_mismatch(spark, tmp_path, amounts):
    table = FileTable(spark, str(tmp_path))
    table.append(amounts(("a", 1)))
    table.append(amounts(("b", 2)).select("amount", "key"))
    with pytest.raises(ValueError, match="amount:bigint"):
        table.append(amounts(("c", 3)).toDF("key", "total"))
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 2)])


def test_append_rejects_labels_with_path_or_glob_characters(spark, tmp_path, amounts):
    with pytest.raises(ValueError, match="label"):
        FileTable(spark, str(tmp_path)).append(amounts(), "../*")


def test_inserts_retried_after_executor_loss_are_deduplicated(
    database, amounts, monkeypatch
):
    real_append = Database.append
    monkeypatch.setattr(
        Database, "append", lambda *args: [real_append(*args) for _ in range(2)]
    )
    table = database.table("amounts")
    rows = [("a", 1), ("a", 1), ("b", 2)]
    table.append(amounts(*rows))
    assert database.scan("amounts").count() == 6
    assert table.commit_count() == 1
    assert_same_rows(table.read().collect(), rows)
    assert_same_rows(table.last_commit().collect(), rows)


def test_table_without_key_is_read_in_balanced_partitions(database, amounts):
    rows = [("a", amount) for amount in [None, 2**40, *range(-16, 64)]]
    database.append(amounts(*rows), "plain")
    scanned_df = database.scan_evenly("plain", "amount")
    partition_sizes = scanned_df.groupBy(spark_partition_id()).count().collect()
    assert sorted(size for _, size in partition_sizes) == [10] * 7 + [12]
    assert_same_rows(scanned_df.collect(), rows)


def test_database_url_is_read_from_session_config(spark, database, set_conf, amounts):
    database.append(amounts(("a", 1)), "plain")
    set_conf(f"{DATABASE_CONF_PREFIX}url", database.url)
    assert Database.of_session(spark, "unused").scan("plain").collect() == [("a", 1)]


def test_partitioned_scan_reads_all_rows_over_multiple_connections(database, amounts):
    rows = [("a", amount) for amount in [None, *range(-5, 60)]]
    database.append(amounts(*rows), "plain")
    scanned_df = database.scan("plain", split_by="amount")
    assert (
        scanned_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )
    assert_same_rows(scanned_df.collect(), rows)

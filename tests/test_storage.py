"""Tests for table key uniqueness, crash recovery and scratch table storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barrelbook.operators.keys import LoadCounts
from barrelbook.schemas import DATE, EXCHANGE_TIME, INT, TEXT, schema
from barrelbook.storage.files import FileSystem
from barrelbook.storage.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    write_scratch_table,
)
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import CORE_TABLES, HOLIDAYS, Warehouse
from tests.support import assert_rows, create_df, get_physical_plan, stopping

QUOTES_LAYOUT = TableLayout(
    "quotes", schema(day=DATE, name=TEXT, value=INT), ("day", "name"), month_of="day"
)
JANUARY = ("2024-01-05", "a", 1)
FEBRUARY = ("2024-02-05", "a", 2)
MARCH = ("2024-03-05", "a", 3)


@pytest.fixture
def quotes(spark):
    return lambda *records: create_df(spark, QUOTES_LAYOUT.schema, records)


def list_partition_files(table, month=""):
    return set(Path(table.path).glob(f"*{month}*/*.parquet"))


def test_create_tables_applies_schemas_and_preserves_existing_rows(spark, warehouse):
    holiday = (2024, "Frost Day", "2024-01-01", "Holiday")
    warehouse.open(HOLIDAYS).append(create_df(spark, HOLIDAYS.schema, [holiday]))
    warehouse.create_tables()
    for layout in CORE_TABLES:
        stored_df = spark.read.parquet(f"{warehouse.root}/{layout.name}").select(
            layout.schema.names
        )
        assert stored_df.schema == layout.schema
    assert_rows(warehouse.read(HOLIDAYS), [holiday])


def test_insert_new_keeps_first_row_per_key(warehouse, quotes):
    table = warehouse.open(QUOTES_LAYOUT).replace(quotes(JANUARY))
    skipped_rows = [
        ("2024-01-05", "a", 0),
        ("2024-02-05", "a", 9),
        ("2024-02-05", None, 9),
    ]
    incoming_df = quotes(*skipped_rows, FEBRUARY)
    counts = table.insert_new(incoming_df, ["value"])
    assert (counts, counts.already_present) == (
        LoadCounts(offered=4, added=1, rejected=1),
        2,
    )
    files = list_partition_files(table)
    assert table.insert_new(incoming_df, ["value"]).added == 0
    assert list_partition_files(table) == files
    assert_rows(table.read(), [JANUARY, FEBRUARY])


def test_upsert_rewrites_only_affected_partitions(warehouse, quotes):
    same_month_row = ("2024-02-20", "b", 5)
    updated_row = ("2024-02-05", "a", 7)
    table = warehouse.open(QUOTES_LAYOUT).replace(
        quotes(JANUARY, FEBRUARY, same_month_row)
    )
    january_files = list_partition_files(table, "2024-01")
    table.upsert(quotes(updated_row, MARCH))
    assert_rows(table.read(), [JANUARY, updated_row, same_month_row, MARCH])
    assert january_files and list_partition_files(table, "2024-01") == january_files
    assert not list(Path(warehouse.root, "_staging", "quotes").iterdir())
    [backup_dir] = Path(warehouse.root, "_previous", "quotes").glob("*/*")
    assert_rows(
        warehouse.spark.read.parquet(str(backup_dir)), [FEBRUARY, same_month_row]
    )


def test_reads_prune_month_partitions(warehouse, quotes):
    table = warehouse.open(QUOTES_LAYOUT).replace(quotes(JANUARY, FEBRUARY, MARCH))
    assert_rows(table.read_around(quotes(JANUARY, MARCH)), [JANUARY, MARCH])
    after_cutoff_df = table.read_after(date(2024, 2, 5))
    assert_rows(after_cutoff_df, [MARCH])
    assert "PartitionFilters: [isnotnull(partition_month" in get_physical_plan(
        after_cutoff_df
    )


@pytest.mark.parametrize(
    "moment", ["2024-03-10 02:30", "0224-03-01 00:00", "1582-10-10 23:59"]
)
def test_existing_keys_match_across_time_zones_and_historical_dates(
    strained, tmp_path, moment
):
    layout = TableLayout(
        "events", schema(time=EXCHANGE_TIME), ("time",), month_of="time"
    )
    df = create_df(strained, layout.schema, [(moment,)])
    table = Warehouse(strained, str(tmp_path)).open(layout).replace(df)
    assert table.insert_new(df).added == 0


def test_failed_replace_preserves_existing_rows(warehouse, quotes):
    table = warehouse.open(QUOTES_LAYOUT).replace(quotes(JANUARY))
    with pytest.raises(Exception, match="bad input"):
        table.replace(
            table.read().withColumn("value", F.raise_error("bad input").cast("int"))
        )
    assert_rows(warehouse.open(QUOTES_LAYOUT).read(), [JANUARY])
    assert_rows(table.replace(quotes(MARCH)).read(), [MARCH])


def test_interrupted_append_is_recovered_exactly_once(warehouse, quotes):
    table = warehouse.open(QUOTES_LAYOUT).replace(quotes(JANUARY))
    with stopping(
        FileSystem, "move", when=lambda _, source, target: "2024-03" in target
    ):
        table.append(quotes(FEBRUARY, MARCH))
    assert_rows(table.read(), [JANUARY, FEBRUARY])
    for _ in range(2):
        assert_rows(warehouse.open(QUOTES_LAYOUT).read(), [JANUARY, FEBRUARY, MARCH])


def test_missing_partition_is_recovered_after_interrupted_upsert(warehouse, quotes):
    same_month_row = ("2024-02-20", "b", 5)
    updated_row = ("2024-02-05", "a", 7)
    table = warehouse.open(QUOTES_LAYOUT).replace(
        quotes(JANUARY, FEBRUARY, same_month_row)
    )
    # Worst case: crash after the old partition is moved out but before the new one is moved in.
    with stopping(
        FileSystem, "move", when=lambda _, source, target: "_staging" in source
    ):
        table.upsert(quotes(updated_row))
    assert_rows(table.read(), [JANUARY])
    assert_rows(
        warehouse.open(QUOTES_LAYOUT).read(), [JANUARY, updated_row, same_month_row]
    )
    table.upsert(quotes(FEBRUARY))
    assert_rows(
        warehouse.open(QUOTES_LAYOUT).read(), [JANUARY, FEBRUARY, same_month_row]
    )


def test_task_retries_do_not_affect_rows_or_counts(spark, warehouse):
    @F.udf("int")
    def fail_on_first_attempt(value):
        if value % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost")
        return value

    layout = TableLayout("numbers", schema(value=INT), key=("value",))
    df = spark.range(0, 3000, numPartitions=3).select(
        fail_on_first_attempt("id").alias("value")
    )
    assert warehouse.open(layout).insert_new(df) == LoadCounts(
        3000, added=3000, rejected=0
    )
    for written_df in (warehouse.read(layout), materialize(df)):
        assert_rows(written_df, [(value,) for value in range(3000)])


def test_external_history_is_read_only_and_not_copied(spark, tmp_path, quotes):
    table = Warehouse(spark, str(tmp_path), quotes=quotes(JANUARY)).open(QUOTES_LAYOUT)
    assert table.insert_new(quotes(JANUARY, MARCH)).added == 1
    assert_rows(table.read(), [JANUARY, MARCH])
    assert_rows(Warehouse(spark, str(tmp_path)).read(QUOTES_LAYOUT), [MARCH])
    with pytest.raises(ValueError, match="cannot be updated"):
        table.upsert(quotes(JANUARY))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_tables_unless_retained(spark):
    def exists(table):
        return all(map(FileSystem(spark, "/").exists, table.rows.inputFiles()))

    with scratch_scope():
        with scratch_scope() as retain:
            temp_table = write_scratch_table(spark.range(3))
            retained_table = retain(
                write_scratch_table(spark.range(5), F.sum("id").alias("n"))
            )
        assert (exists(temp_table), exists(retained_table)) == (False, True)
        assert (retained_table.count, retained_table.totals) == (5, {"n": 10})
    assert not exists(retained_table)

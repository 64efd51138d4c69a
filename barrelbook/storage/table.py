"""A keyed Parquet table with atomic writes."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelbook.functions import ColumnOrName
from barrelbook.operators import keys
from barrelbook.schemas import DATE, INT, LONG, schema
from barrelbook.storage.files import FileSystem
from barrelbook.storage.staging import StagedChange, WriteMode, StagedFolder

log = logging.getLogger(__name__)

_LOAD_PARTITION = "partition_load"
_MONTH_PARTITION = "partition_month"
_BUCKET_PARTITION = "partition_bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema, key and partitioning.

    The optional partition levels are, outermost first: ``load_no`` if ``by_load`` is set, the month
    of the ``month_of`` column, and a hash of the key modulo ``buckets``.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    month_of: str | None = None
    buckets: int = 0
    by_load: bool = False


class Table:
    """A table stored at ``path`` with the given ``layout``. Any write creates it if it is missing.

    ``history`` holds historical rows stored externally. Reads include them without copying them
    into the table. They cannot be modified from here, so a table with history is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        history: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._history = history
        self._files = FileSystem(spark, path)
        self._folder = StagedFolder(spark, path)
        partition_types = {_LOAD_PARTITION: LONG} if layout.by_load else {}
        partition_types |= {_MONTH_PARTITION: DATE} if layout.month_of else {}
        partition_types |= {_BUCKET_PARTITION: INT} if layout.buckets else {}
        self._partitions = list(partition_types)
        self._stored_schema = schema(*layout.schema, **partition_types)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._files.exists(self.path)

    def create(self) -> Self:
        """Create an empty table with the layout's schema if it does not exist."""
        if not self.exists():
            partition_dirs = (f"{name}={_NULL_PARTITION}" for name in self._partitions)
            self._no_rows().drop(*self._partitions).write.parquet(
                "/".join([self.path, *partition_dirs])
            )
        return self

    def declare(self, name: str) -> None:
        """Register or refresh the table in the Spark catalog as the external table ``name``."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partitions)})"
            if self._partitions
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._stored_schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :path",
            args={"path": self._files.absolute(self.path)},
        )
        if self._partitions:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def recover(self) -> Self:
        """Complete any write that an interrupted job left partially committed."""
        self._folder.recover()
        return self

    def read(self) -> DataFrame:
        """Return all rows. A missing table is treated as empty."""
        return self._read_where(F.lit(True))

    def read_after(self, day: date | Column) -> DataFrame:
        """Return rows dated strictly after the constant ``day``, pruning earlier months."""
        partition_filter = F.col(_MONTH_PARTITION) >= F.trunc(F.lit(day), "month")
        return self._read_where(
            partition_filter & (F.to_date(self.layout.month_of) > F.lit(day))
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return stored rows in the partitions and key range of ``df``, covering all key matches."""
        if self._history is None and not self.exists():
            return self.read()
        return self._read_within(df.agg(*self._reach()).first())

    def read_loads_after(self, load_no: int) -> DataFrame:
        """Return rows from loads after ``load_no``, without listing files in other partitions."""
        load_paths = [
            f"{self.path}/{_LOAD_PARTITION}={load}"
            for load in self.stored_loads()
            if load > load_no
        ]
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        df = reader.parquet(*load_paths) if load_paths else self._no_rows()
        return df.select(self.layout.schema.names)

    def stored_loads(self) -> list[int]:
        """Return the load numbers that added rows to a table partitioned with ``by_load``."""
        return list(map(int, self._top_folders(_LOAD_PARTITION)))

    def high_water_mark(self, column: str) -> Any:
        """Return the maximum value of ``column``, or ``None`` if the table is empty or missing.

        If the table is partitioned by ``column``, only the latest month is read.
        """
        months = (
            self._top_folders(_MONTH_PARTITION)
            if column == self.layout.month_of
            else []
        )
        partition_filter = (
            F.col(_MONTH_PARTITION) >= max(months) if months else F.lit(True)
        )
        return self._read_where(partition_filter).agg(F.max(column)).first()[0]

    def append(self, df: DataFrame) -> int:
        """Append ``df`` without checking for duplicate keys and return the number of rows written."""
        observation = Observation()
        change = self._stage(df, WriteMode.APPEND, observation)
        row_count = observation.get["rows"]
        if row_count:
            self._folder.commit(change)
        else:
            self._folder.abandon(change)
            self.create()
        return row_count

    def insert_new(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> keys.LoadCounts:
        """Insert rows whose key has no nulls and is not already stored. Never update existing rows.

        Rows are deduplicated by key, keeping the first according to ``order_by``; omit it only if
        the keys in ``df`` are unique. ``transform`` builds the rows to store and runs after
        filtering and deduplication, to avoid processing discarded rows.
        """
        key = self.layout.key
        batch_stats = df.agg(*keys.load_count_aggregates(key), *self._reach()).first()
        new_df = keys.select_rows_to_insert(
            df, self._read_within(batch_stats), key, order_by
        )
        counts = keys.LoadCounts(
            batch_stats.offered, self.append(transform(new_df)), batch_stats.rejected
        )
        log.info("%s: %s", self.layout.name, counts)
        return counts

    def adopt(self, df: DataFrame) -> None:
        """Import uniquely keyed rows: bulk load a missing table, otherwise insert only new keys."""
        if self.exists() or self._history is not None:
            self.insert_new(df)
        else:
            self.replace(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must have one row per key.

        Only the month and bucket partitions affected by ``df`` are rewritten.
        """
        self._require_no_history("updated")
        if self.layout.by_load or self.layout.month_of not in (None, *self.layout.key):
            raise ValueError(
                f"an update could move a row of {self.layout.name} to another month"
            )
        if not self.exists():
            self.replace(df.hint("rebalance", *self.layout.key))
            return
        df = df.select(self.layout.schema.names).persist()
        try:
            batch_stats = df.agg(F.count("*").alias("size"), *self._reach()).first()
            if batch_stats.size:
                existing_df = self._read_where(self._in_folders(batch_stats))
                merged_df = keys.filter_new_keys(
                    existing_df, df, self.layout.key
                ).unionByName(df)
                mode = (
                    WriteMode.REPLACE_PARTITIONS
                    if self._partitions
                    else WriteMode.REPLACE_ALL
                )
                self._folder.commit(
                    self._stage(merged_df.hint("rebalance", *self.layout.key), mode)
                )
        finally:
            df.unpersist()

    def amend(self, df: DataFrame, removed: DataFrame) -> None:
        """Upsert ``df`` and delete the keys in ``removed`` in a single commit.

        Only the affected month partitions are rewritten, so the month must be part of the key.
        """
        self._require_no_history("amended")
        key = list(self.layout.key)
        if self._partitions != [_MONTH_PARTITION] or self.layout.month_of not in key:
            raise ValueError(
                f"{self.layout.name} is not stored by the month of its key"
            )
        changed_keys = df.select(key).union(removed.select(key))
        bounds = changed_keys.agg(*self._reach()).first()
        if not bounds.months:
            return
        unchanged_df = keys.filter_new_keys(
            self._read_where(self._in_folders(bounds)), changed_keys, key
        )
        merged_df = unchanged_df.unionByName(df.select(unchanged_df.columns))
        change = self._stage(merged_df, WriteMode.REPLACE_PARTITIONS)
        # If all rows in a month are deleted, stage an empty partition to overwrite the old one.
        for partition_path in (
            f"{change.output}/{_MONTH_PARTITION}={month}" for month in bounds.months
        ):
            if not self._files.exists(partition_path):
                self._no_rows().drop(_MONTH_PARTITION).write.parquet(partition_path)
        self._folder.commit(change)

    def replace(self, df: DataFrame) -> Self:
        """Overwrite the table with ``df``. Existing rows are preserved if computing ``df`` fails."""
        self._require_no_history("replaced")
        self._folder.commit(self._stage(df, WriteMode.REPLACE_ALL))
        return self

    def _require_no_history(self, action: str) -> None:
        if self._history is not None:
            raise ValueError(
                f"{self.layout.name} has history elsewhere and cannot be {action}"
            )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(path)

    def _no_rows(self) -> DataFrame:
        return self.spark.range(1).to(self._stored_schema).limit(0)

    def _read_where(self, condition: Column) -> DataFrame:
        df = self._scan(self.path) if self.exists() else self._no_rows()
        if self._history is not None:
            df = df.unionByName(self._as_stored(self._history))
        return df.filter(condition).select(self.layout.schema.names)

    def _month(self) -> Column:
        return F.trunc(F.to_date(self.layout.month_of), "month")

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.layout.key), F.lit(self.layout.buckets))

    def _top_folders(self, column: str) -> list[str]:
        partition_specs = (
            dir_name.partition("=") for dir_name in self._files.names_in(self.path)
        )
        return [
            value
            for name, _, value in partition_specs
            if name == column and value != _NULL_PARTITION
        ]

    def _reach(self) -> list[Column]:
        """Return aggregates for a batch's key bounds and partition values, used to prune reads."""
        aggregates = keys.key_bound_aggregates(self.layout.key)
        if self.layout.month_of in self.layout.key:
            aggregates.append(
                F.collect_set(self._month()).cast("array<string>").alias("months")
            )
        if self.layout.buckets:
            aggregates.append(F.collect_set(self._bucket()).alias("buckets"))
        return aggregates

    def _in_folders(self, bounds: Row) -> Column:
        in_months = (
            F.col(_MONTH_PARTITION).isin(bounds.months)
            if "months" in bounds
            else F.lit(True)
        )
        return (
            in_months & F.col(_BUCKET_PARTITION).isin(bounds.buckets)
            if "buckets" in bounds
            else in_months
        )

    def _read_within(self, bounds: Row) -> DataFrame:
        return keys.filter_by_key_bounds(
            self._read_where(self._in_folders(bounds)), self.layout.key, bounds
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, filling missing columns with null, and add partition columns."""
        df = df.to(self.layout.schema)
        if self.layout.by_load:
            df = df.withColumn(_LOAD_PARTITION, F.col("load_no"))
        if self.layout.month_of:
            df = df.withColumn(_MONTH_PARTITION, self._month())
        return (
            df.withColumn(_BUCKET_PARTITION, self._bucket())
            if self.layout.buckets
            else df
        )

    def _stage(
        self, df: DataFrame, mode: WriteMode, observation: Observation | None = None
    ) -> StagedChange:
        df = self._as_stored(df)
        if self._partitions:
            # Rebalance to avoid small files while still splitting oversized partitions.
            df = df.hint("rebalance", *self._partitions)
        if observation:
            df = df.observe(observation, F.count("*").alias("rows"))
        if self.layout.key:
            # Sorting by key tightens min/max statistics, so key range filters can skip row groups.
            df = df.sortWithinPartitions(*self._partitions, *self.layout.key)
        change = self._folder.begin(mode)
        df.write.partitionBy(*self._partitions).parquet(change.output)
        return change

"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from barrelbook.operators.joins import BROADCAST_SETTING
from barrelbook.operators.skew import HOT_ROWS_SETTING
from barrelbook.sources.snapshot import TABLES
from barrelbook.sql_specs import load_sql_spec

Record = Mapping[str, object] | Sequence[object]

SETTLEMENT_HEADER = (
    "Settlement Date,Product,Product ID,Product Code,Location,Transportation,Basis,Instrument,"
    "Instrument Start Date,Instrument End Date,Settlement Price"
).split(",")

_STRING_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def create_stress_test_session(spark: SparkSession) -> SparkSession:
    """Create a session with broadcast joins disabled, a low skew threshold and a DST time zone."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set(HOT_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Edmonton")
    return session


def create_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    """Create an Arrow table from tuples or dicts.

    Omitted columns are null. Dates, timestamps and decimals may be given as strings.
    """

    def cast_value(field: StructField, value: object) -> object:
        parser = _STRING_PARSERS.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    rows = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in records
    ]
    columns = {
        field.name: [cast_value(field, row.get(field.name)) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from records in the format accepted by :func:`create_arrow_table`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_snapshot(output_dir: Path, **tables: Iterable[Record]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def settlement_file(day: str, landed_at: str, *quotes: tuple) -> list[tuple]:
    """Build the line records of a valid file for ``day`` from May 2024 (market, price) quotes."""
    lines = [
        f"{day},Crude,1,{market},Hub,Trunk,Fixed,May-24,2024-05-01,2024-05-31,{price}"
        for market, price in quotes
    ]
    numbered_lines = enumerate([",".join(SETTLEMENT_HEADER), *lines], start=1)
    return [(day, landed_at, line_number, text) for line_number, text in numbered_lines]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: object, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject and expect a crash at the first ``method`` call whose positional args satisfy ``when``."""
    original = getattr(owner, method)

    def crash_on_match(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise SimulatedCrash("stopped on cue")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_match), pytest.raises(
        Exception, match="stopped on cue"
    ):
        yield


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of a snapshot."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows(df: DataFrame, expected: Iterable[Record]) -> None:
    """Assert that ``df`` contains exactly the expected records, in any order."""
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    assert_same_rows(
        collect_rows(df), collect_rows(create_arrow_table(nullable_schema, expected))
    )


def assert_matches_spec(df: DataFrame, data_dir: str, spec: str) -> int:
    """Assert that ``df`` matches the named SQL spec's columns and rows, and return the row count."""
    expected = run_sql(data_dir, load_sql_spec(spec))
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), collect_rows(expected))
    return len(expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections of rows are equal as multisets.

    Doubles are compared with a tolerance because summation order can vary. All other values must
    match exactly.
    """
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"
    extra_rows = actual[len(expected) :][:3] or expected[len(actual) :][:3]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {extra_rows}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return (
        [
            f"{value:.8f}" if isinstance(value, Decimal | int) else str(value)
            for value in exact_values
        ],
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

"""Validate and parse daily settlement files.

The input has one row per line: ``file_date``, ``fetched_at``, ``line_no``, ``line_text`` and, for
lines read from files, a ``path`` that distinguishes files with the same date and fetch time. Each
line is split once, within its partition, using a small lookup table of header metadata. Files are
never collected on a single node, and the raw text is never shuffled.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions import parsing
from barrelbook.functions.csv_lines import field_position, field_text, split_fields
from barrelbook.functions.dates import is_weekday, span
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import materialize, write_scratch_table

FILE_KEY_COLUMNS = ("file_date", "fetched_at", "path")
ARRIVAL_ORDER = ("fetched_at", "file_date", "path", "line_no")

# Maps each output column to its name in the source header.
_SOURCE_COLUMN_NAMES = {
    "settlement_date": "Settlement Date",
    "market": "Product Code",
    "instrument": "Instrument",
    "settlement_value": "Settlement Price",
    "instrument_start_date": "Instrument Start Date",
    "instrument_end_date": "Instrument End Date",
}
# Columns required in a valid settlement file header. Their values are not stored.
_SIGNATURE_COLUMNS = ("Product", "Location", "Transportation", "Basis", "Product ID")


@dataclass(frozen=True)
class SettlementFiles:
    """The result of parsing settlement files.

    ``status`` has one row per file, marked ``ok``, ``empty``, ``malformed`` or ``bad_header``.
    ``rows`` has one typed row per data line of the ``ok`` files.
    ``days`` maps each observed status to the sorted dates of the files with that status.
    """

    status: DataFrame
    rows: DataFrame
    days: dict[str, list[date]]


def parse_settlement_files(lines: DataFrame) -> SettlementFiles:
    """Parse files with any column layout. A single malformed line rejects the whole file."""
    parsed = materialize(cast_settlements(normalize_settlements(lines)))
    status_table = write_scratch_table(
        file_status(parsed), F.collect_set(F.struct("status", "file_date")).alias("met")
    )
    dates_by_status: dict[str, list[date]] = {}
    for status, file_date in sorted(status_table.totals["met"]):
        dates_by_status.setdefault(status, []).append(file_date)
    rows = parsed.filter("is_data")
    if dates_by_status.keys() - {"ok", "empty"}:
        rows = rows.join(
            status_table.rows.filter(F.col("status") != "ok"),
            list(FILE_KEY_COLUMNS),
            "left_anti",
        )
    return SettlementFiles(
        status_table.rows,
        rows.select(*FILE_KEY_COLUMNS, "line_no", *_SOURCE_COLUMN_NAMES),
        dates_by_status,
    )


def normalize_settlements(lines: DataFrame) -> DataFrame:
    """Extract the six output fields as strings by header name, and add validation flags."""
    lines_with_positions = _with_header_positions(lines)
    fields, width = F.col("fields"), F.col("width")
    return lines_with_positions.withColumn(
        "fields", split_fields(F.col("line_text"))
    ).select(
        *FILE_KEY_COLUMNS,
        "line_no",
        *(
            field_text(fields, F.col(f"{name}_at")).alias(name)
            for name in _SOURCE_COLUMN_NAMES
        ),
        ((F.col("line_no") != 1) & (F.col("line_text") != "")).alias("is_data"),
        width.isNull().alias("lacks_header"),
        (fields.isNull() | (F.array_size(fields) > width)).alias("is_malformed"),
    )


def cast_settlements(normalized: DataFrame) -> DataFrame:
    """Cast the date and price columns. Unparseable values become null."""
    date_columns = ("settlement_date", "instrument_start_date", "instrument_end_date")
    date_casts = {name: parsing.iso_date(name) for name in date_columns}
    return normalized.withColumns(
        date_casts | {"settlement_value": parsing.price("settlement_value")}
    )


def file_status(normalized: DataFrame) -> DataFrame:
    """Aggregate normalized lines into a ``status`` and a ``data_lines`` count for each file."""
    data_line_count = F.count_if("is_data")
    status = (
        F.when(F.bool_or("lacks_header"), "bad_header")
        .when(F.bool_or("is_malformed"), "malformed")
        .when(data_line_count == 0, "empty")
        .otherwise("ok")
    )
    return normalized.groupBy(*FILE_KEY_COLUMNS).agg(
        status.alias("status"), data_line_count.alias("data_lines")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cause a file to be rejected, with their ``fault``, for manual repair."""
    fields = split_fields(F.col("line_text"))
    width = F.col("width")
    error_type = (
        F.when(width.isNull(), F.when(F.col("line_no") == 1, "bad_header"))
        .when(fields.isNull(), "wrongly_quoted")
        .when(F.array_size(fields) > width, "too_many_fields")
    )
    validated = _with_header_positions(lines).select(
        *lines.columns, error_type.alias("fault")
    )
    return validated.filter(F.col("fault").isNotNull())


def build_load_status(status: DataFrame) -> DataFrame:
    """Add a ``missing`` row to ``status`` for each weekday in its date range that has no file."""
    date_range = status.agg(span(F.min("file_date"), F.max("file_date")).alias("days"))
    expected_dates = date_range.select(F.explode("days").alias("file_date")).filter(
        is_weekday("file_date")
    )
    missing_dates = expected_dates.join(status, "file_date", "left_anti")
    return status.unionByName(
        missing_dates.withColumns({"status": F.lit("missing"), "data_lines": F.lit(0)}),
        allowMissingColumns=True,
    )


def _with_header_positions(lines: DataFrame) -> DataFrame:
    """Add each output column's position and, for valid headers, the field count as ``width``."""
    if "path" not in lines.columns:
        lines = lines.withColumn("path", F.lit(""))
    fields = F.col("fields")
    is_valid_header = F.least(
        *(field_position(fields, name).isNotNull() for name in _SIGNATURE_COLUMNS)
    )
    positions = (
        field_position(fields, source_name).alias(f"{name}_at")
        for name, source_name in _SOURCE_COLUMN_NAMES.items()
    )
    headers = (
        lines.filter(F.col("line_no") == 1)
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            *FILE_KEY_COLUMNS,
            F.when(is_valid_header, F.array_size(fields)).alias("width"),
            *positions,
        )
    )
    return join_lookup(lines, headers, FILE_KEY_COLUMNS)

"""Validate and parse downloaded trade files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions import parsing
from barrelbook.functions.csv_lines import (
    field_count,
    field_position,
    extract_field,
    split_fields,
    split_unquoted_fields,
)
from barrelbook.operators.joins import join_lookup, filter_by_ids
from barrelbook.operators.keys import all_not_null
from barrelbook.operators.ordering import with_running_total
from barrelbook.storage.scratch import materialize, write_scratch_table

ARRIVAL_ORDER = ("ingest_seq",)
LISTING_KEY_COLUMNS = ("ref_id", "ingest_seq", "exported_at")

# Maps each output column to its name in the exchange's header. A file may use either name.
SOURCE_COLUMN_NAMES = {
    "ref_id": "Ref #",
    "market": "Market",
    "delivery_point": "Location",
    "carrier": "Pipeline",
    "price_index": "Index",
    "instrument": "Instrument",
    "start_date": "Start Date",
    "end_date": "End Date",
    "volume": "Volume",
    "trade_uom": "Trade UOM",
    "price": "Price",
    "trade_ts": "Date/Time",
    "trade_type": "Type",
    "settlement": "Settlement",
    "invoice_uom": "Invoice UOM",
    "direct_drive": "Direct Drive",
}


@dataclass(frozen=True)
class ValidatedDownloads:
    """The result of validating trade files.

    ``status`` has one row per ``path``, marked ``ok``, ``malformed`` or ``bad_header``, with its
    ``first_bad_line``. ``lines`` has the unparsed data lines of the ``ok`` files, numbered in
    arrival order. ``listings`` has the :data:`LISTING_KEY_COLUMNS` of those lines.
    """

    status: DataFrame
    lines: DataFrame
    listings: DataFrame

    @property
    def exports(self) -> DataFrame:
        """All ``lines``, parsed into the ``trade_exports`` schema plus ``path``."""
        return _parse_rows(self.lines)

    def exports_among(self, selected_ids: DataFrame) -> DataFrame:
        """Parse and return only the ``exports`` whose ``ingest_seq`` is in ``selected_ids``."""
        return _parse_rows(filter_by_ids(self.lines, selected_ids, "ingest_seq"))


def validate_downloads(lines: DataFrame) -> ValidatedDownloads:
    """Validate each file's numbered lines against its own header, allowing any column order.

    The whole file is rejected if its header is missing a trade column, or if any line has invalid
    quoting or a different field count from the header. Otherwise a truncated or misaligned row
    would be stored permanently and block the valid copy in the next download.
    """
    line = F.col("line_text")
    is_data = F.col("line_no") > 1
    lines, headers = lines.withColumnRenamed(
        "arrived_at", "exported_at"
    ), write_scratch_table(_parse_headers(lines))
    validated_lines = materialize(
        join_lookup(lines, headers, ["path"])
        .select(
            "path",
            "exported_at",
            "line_no",
            (field_count(line) == F.col("width")).eqNullSafe(True).alias("is_sound"),
            extract_field(line, F.col("ref_id_at")).alias("ref_id"),
        )
        .withColumn("ref_id", parsing.whole_number("ref_id"))
    )
    first_bad_line = F.min(F.when(~F.col("is_sound"), F.col("line_no")))
    status_expr = (
        F.when(first_bad_line == 1, "bad_header")
        .when(first_bad_line > 1, "malformed")
        .otherwise("ok")
    )
    status = materialize(
        validated_lines.groupBy("path", "exported_at").agg(
            status_expr.alias("status"),
            first_bad_line.alias("first_bad_line"),
            F.count_if(is_data).alias("data_lines"),
        )
    )
    valid_files = status.filter(F.col("status") == "ok")
    row_offsets = with_running_total(
        valid_files, [], ["exported_at", "path"], "data_lines", "so_far"
    ).select("path", (F.col("so_far") - F.col("data_lines")).alias("rows_before"))
    file_metadata = write_scratch_table(row_offsets.join(headers.rows, "path"))

    def with_ingest_seq(df: DataFrame) -> DataFrame:
        accepted_lines = join_lookup(
            df.filter(is_data), file_metadata, ["path"], "inner"
        )
        return accepted_lines.withColumn(
            "ingest_seq", F.col("rows_before") + F.col("line_no") - 1
        )

    return ValidatedDownloads(
        status,
        with_ingest_seq(lines),
        with_ingest_seq(validated_lines).select(*LISTING_KEY_COLUMNS),
    )


def cast_trades(exports: DataFrame) -> DataFrame:
    """Cast the delivery dates, trade time, volume and price. Unparseable values become null."""
    return exports.withColumns(
        {
            "start_date": parsing.us_date("start_date"),
            "end_date": parsing.us_date("end_date"),
            "trade_ts": parsing.us_timestamp("trade_ts"),
            "volume": parsing.whole_number("volume"),
            "price": parsing.price("price"),
        }
    )


def _parse_rows(lines: DataFrame) -> DataFrame:
    def get_field(name: str) -> Column:
        text = F.get("fields", F.col(f"{name}_at") - 1)
        return F.when(text != "", text).alias(name)

    return (
        lines.withColumn("fields", split_unquoted_fields(F.col("line_text")))
        .select(
            "ingest_seq", "exported_at", *map(get_field, SOURCE_COLUMN_NAMES), "path"
        )
        .withColumn("ref_id", parsing.whole_number("ref_id"))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the ``width`` and column positions of each header that has every trade column."""
    fields = F.col("fields")
    positions = {
        f"{name}_at": F.coalesce(
            field_position(fields, source_name), field_position(fields, name)
        )
        for name, source_name in SOURCE_COLUMN_NAMES.items()
    }
    return materialize(
        lines.filter(F.col("line_no") == 1)
        .select("path", split_fields(F.col("line_text")).alias("fields"))
        .withColumns(positions | {"width": F.array_size(fields)})
        .drop("fields")
    ).filter(all_not_null(*positions))

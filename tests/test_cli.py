"""End-to-end CLI tests, from ingesting landed CSV files to querying the SQL views."""

import csv
import logging

import pytest

from barrelbook.catalog import get_named_queries
from barrelbook.cli import main
from barrelbook.feeds.trades import SOURCE_COLUMN_NAMES
from barrelbook.storage.warehouse import SPOT, TRADES, Warehouse
from barrelbook.streaming.alerts import ALERTS
from tests.support import assert_rows, settlement_file

TRADE_CSV_LINE = "7,HVY,Hub,Trunk,Fixed,May-24,5/1/2024,5/31/2024,3000,BBLS,-16,4/3/2024 9:00:00,Physical,,,"
SHEETS = ("bid-weeks", "notice-sheet", "holiday-sheet")


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that takes an argument list and the names of the path options to add."""
    settlement_lines = settlement_file(
        "2024-04-03", "2024-04-04", ("CS", 80), ("HVY", -15.5)
    )
    files = {
        "settlement-files/2024-04-03.csv": [text for *_, text in settlement_lines],
        "trade-downloads/trades.csv": [
            ",".join(SOURCE_COLUMN_NAMES.values()),
            TRADE_CSV_LINE,
        ],
        "bid-weeks.csv": [
            "Bid Week,Start Date,End Date",
            "April 2024 Delivery,3/1/2024,3/13/2024",
        ],
        "notice-sheet.csv": [
            "Year,Delivery Month,First Trade,Last Trade,Notice Date",
            "2024,2024-05-01,2024-04-01,2024-04-12,2024-04-15",
        ],
        "holiday-sheet.csv": [
            "Year,Holiday Name,Observed Text",
            '2024,Frost Day,"Monday, January 1, 2024"',
        ],
        "benchmarks.csv": [
            "price_date,market,delivery_period,quote_value",
            '2024-04-03,"Cushing, Ok",Spot Price FOB,81',
            "2024-04-03,Europe Brent,Spot Price FOB,85",
        ],
    }
    paths = {"warehouse": tmp_path / "warehouse"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(content))
        top_level_name = name.split("/")[0]
        paths[top_level_name.removesuffix(".csv")] = tmp_path / top_level_name
    yield lambda args, *path_options: main(
        [*args, *(f"--{o}={paths[o]}" for o in path_options)]
    )
    logging.getLogger("barrelbook").setLevel(logging.NOTSET)


def read_exported_csv(export_dir):
    lines = [
        line
        for part_file in export_dir.glob("*.csv")
        for line in part_file.read_text().splitlines()
    ]
    return list(csv.reader(lines))


def test_nightly_pipeline_end_to_end(run, tmp_path):
    inputs = ("settlement-files", "trade-downloads", "benchmarks", *SHEETS)
    run(["nightly", "--as-of=2024-04-05"], "warehouse", *inputs)
    query = "SELECT market, implied_price, brent_spot FROM prices_with_benchmarks"
    run(["sql", query, "--csv", f"--output={tmp_path}/out"], "warehouse", "benchmarks")
    assert read_exported_csv(tmp_path / "out")[1:] == [["HVY", "64.500", "85.000000"]]
    total_report = read_exported_csv(tmp_path / "warehouse/exports/volume_report_total")
    assert total_report[1:] == [
        ["(5, 2024)", "5", "2024", "All Markets", "bbls per day", "100.0"]
    ]


def test_batch_jobs_run_individually(spark, run, tmp_path, capsys):
    daily_prices_args = (
        ["daily-prices", "--as-of=2024-04-05", "--backfill"],
        "warehouse",
        "settlement-files",
    )
    run(["init"], "warehouse")
    with pytest.raises(RuntimeError, match="roll calendar is empty"):
        run(*daily_prices_args)
    run(["calendars"], "warehouse", *SHEETS)
    run(*daily_prices_args)
    run(["load-trades"], "warehouse", "trade-downloads")
    run(["volume-reports"], "warehouse")
    run(["manifest", "--as-of=2024-04-05"], "warehouse")
    manifest = capsys.readouterr().out
    assert "2024-04-04.csv" in manifest and "2024-04-03.csv" not in manifest
    assert (
        read_exported_csv(tmp_path / "warehouse/exports/volume_report_by_market")[1][3]
        == "HVY"
    )

    correction_lines = [
        text for *_, text in settlement_file("2024-04-03", "2099-01-01", ("HVY", -17))
    ]
    (tmp_path / "settlement-files/2024-04-03_20990101T000000.csv").write_text(
        "\n".join(correction_lines)
    )
    run(["load-settlements", "--latest-wins"], "warehouse", "settlement-files")
    spot_df = Warehouse(spark, f"{tmp_path}/warehouse").read(SPOT)
    assert_rows(
        spot_df.select("market", "settlement_value"), [("CS", 80), ("HVY", -17)]
    )


def test_streaming_jobs_populate_warehouse(spark, run, tmp_path):
    run(["calendars"], "warehouse", *SHEETS)
    run(["stream-settlements"], "warehouse", "settlement-files")
    run(["stream-trades"], "warehouse", "trade-downloads")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert [warehouse.read(table).count() for table in (SPOT, TRADES, ALERTS)] == [
        2,
        1,
        1,
    ]


def test_named_queries_are_listed_and_accept_parameters(run, odd_dir, capsys):
    run(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in get_named_queries())
    coverage_args = ["query", "settlement_day_coverage", f"--data={odd_dir}"]
    run([*coverage_args, "--start=2020-02-29", "--end=2020-02-29"])
    assert "weekend" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no threshold"):
        run([*coverage_args, "--threshold=-20"])

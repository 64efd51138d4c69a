"""Generate a small snapshot dense in edge cases. All data, including malformed values, is synthetic.

Values are sampled from short lists, so ties, duplicate keys and exact boundary values are frequent.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from barrelbook import schemas
from tests.support import SETTLEMENT_HEADER, write_snapshot

# The last two values sort differently by code point than by UTF-16 code unit.
GRADES = [
    "HVY",
    "HVY ",
    "hvy",
    "LGT",
    "SYN",
    "cs",
    "All Markets",
    "G1",
    "G2",
    "G3",
    "～",
    "😀",
]
SPREADS = [
    "HVY/LGT",
    "X/HVY",
    "X/LGT",
    "Y/X",
    "Y/Z",
    "P/R",
    "LGT/LGT",
    "/HVY",
    "HVY/",
    "A/B/C",
]
STEADY_MARKETS = ["CS", "CL", "HVY", "LGT", "SYN", "G1", "G2", "😀", "HVY/LGT", "FLAT"]
MARKETS = ["CS", "CL", *GRADES, *SPREADS]
PRICES = (
    "-15 -15 -14 -14.5 -15.0005 -13.9995 -22.25 -12.3456 -3 0 0.0005 2.5 150".split()
)
UNITS = ["BBLS", "M3", "CONTRACT", "BBLS_PER_DAY"] * 4 + ["TONNES", "bbls", "M3 "]
VOLUMES = [1000, 1000, 1000, 62898, 10000, 1, 45, 0, -700]
BENCHMARKS = [
    "Cushing, Ok",
    "CUSHING, OK ",
    " Cushing, Ok",
    "Europe Brent",
    "europe brent",
    None,
]
BENCHMARK_PERIODS = ["Spot Price FOB", "Spot Price FOB", "spot price fob ", "Future 1"]
# Cover the daylight saving gap, month ends, and trades exactly one and ten minutes apart.
TRADE_DATES = [
    "2023-12-05",
    "2024-01-05",
    "2024-01-31",
    "2024-02-06",
    "2024-02-29",
    "2024-03-10",
]
TRADE_TIME_OFFSETS_SECONDS = [
    0,
    0,
    60,
    600,
    1201,
    7170,
    7200,
    7230,
    9000,
    10790,
    10810,
    86100,
    86430,
]

EDGE_CASE_NUMBERS = [
    "",
    "N/A",
    "1,500",
    "(4.25)",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "9" * 40,
    "12.5",
    "+7.00",
]
MALFORMED_ISO_DATES = [
    "",
    "TBD",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01T00:00",
    "3/1/2024",
]
MALFORMED_US_DATES = [
    "",
    "TBD",
    "6/31/2024",
    "3/1/24",
    "2024-03-01",
    "3/1/2024 25:00:00",
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseDataGenerator(seed)
    trades = [
        generator.trade(ref_id) for ref_id in generator.sample(range(-50, 5000), 1500)
    ]
    return write_snapshot(
        output_dir,
        settlements=generator.settlements(),
        trades=trades[:1000],
        settlement_exports=generator.settlement_lines(),
        trade_exports=generator.downloads(trades[700:]),
        index_exports=[generator.index_row() for _ in range(200)],
        production=[generator.production_report() for _ in range(200)],
        benchmark_prices=generator.benchmark_quotes(),
        trade_parties=[
            generator.parties(ref_id) for ref_id in range(-5, 5000) if ref_id % 11
        ],
        bid_weeks=[
            ("November 2023 Delivery", "10/2/2023", "10/13/2023"),
            (" december 2023 DELIVERY ", "11/01/2023", "11/18/2023"),
            ("December 2023 Delivery", " ", "11/19/2023"),
            ("January 2024 Delivery", "12/1/2023", "12/14/2023"),
            ("January 2024 Delivery", "12/1/2023", "12/14/2023"),
            ("February 2024 Delivery", "1/2/2024", "1/12/2024"),
            ("March 2024 Delivery", "2/1/2024", "2/16/2024"),
            ("August 2023 Delivery", "7/3/2023", None),
            (None, "9/1/2023", "9/15/2023"),
        ],
        notice_sheet=[
            (2024, "2024-02-01", "2024-01-02", "2024-01-15", "2024-01-16"),
            (2024, "2024-03-01", "2024-02-01", "2024-02-16", " 2024-02-20"),
            (None, "2024-03-01", None, "2024-02-16", "2024-02-20"),
            (2024, None, "2024-02-01", "2024-02-16", "2024-02-20"),
            (2024, "2024-04-01", "2024-03-01", "2024-03-13", "2024-03-14"),
            (2024, "2024-05-01", "2024-04-01", "2024-04-12", "2024-03-27"),
            (2024, "2024-07-15", "2024-06-03", "", None),
        ],
        holiday_sheet=[
            (2024, "Frost Day", "Monday, January 1, 2024"),
            (2024, "Frost Day", " monday JANUARY 1, 2024 "),
            (2024, None, "Sunday, February 19, 2024"),
            (2023, "Lantern Eve (EARLY close)", "Friday, December 22, 2023"),
            (None, "To follow", "TBD"),
            (2024, "To follow", None),
        ],
    )


def _month(day: date, month_offset: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def _days(first: str, last: str) -> list[date]:
    start = date.fromisoformat(first)
    end = date.fromisoformat(last)
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _format_csv_line(fields: Sequence[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


class _EdgeCaseDataGenerator(Random):
    def usually(
        self, common_value: object, *rare_values: object, odds: int = 20
    ) -> object:
        return self.choices(
            [common_value, *rare_values], [odds, *[1] * len(rare_values)]
        )[0]

    def or_null(self, value: object, null_probability: float = 0.04) -> object:
        return None if self.random() < null_probability else value

    def or_spoilt(self, value: object, malformed_values: Sequence[str]) -> str | None:
        if value is None:
            return None
        return self.usually(str(value), f" {value} ", self.choice(malformed_values))

    def price(self, market: str | None) -> Decimal:
        if market == "FLAT":
            return Decimal("-15.1")
        if market in ("CS", "CL"):
            return Decimal(self.randrange(700_000, 800_000)) / 10_000
        return Decimal(self.choice(PRICES))

    def periods(self, day: date) -> list[tuple[str, date, date]]:
        def build_period(
            label_format: str, first: int, num_months: int
        ) -> tuple[str, date, date]:
            start = _month(day, first)
            return (
                start.strftime(label_format),
                start,
                _month(start, num_months) - timedelta(1),
            )

        label, start, end = build_period("%b-%y", 1, 1)
        return [
            *(build_period("%b-%y", first, 1) for first in range(1, 8)),
            *(
                build_period(*spec)
                for spec in [("Q%m-%y", 1, 3), ("Cal-%m", 3, 12), ("%b/x-%y", 1, 2)]
            ),
            build_period("CAL %y", 2, 12),
            (start.strftime("%B-%y").upper(), start, end),
            (f"Bal {label}", start + timedelta(9), end),
            (label.lower(), start, end),
        ]

    def settlements(self) -> Iterator[tuple]:
        days = [
            day for day in _days("2023-10-20", "2024-03-12") if self.random() < 0.85
        ]
        for day in [date(1969, 10, 30), *days, date(2031, 1, 6)]:
            periods = self.periods(day)
            quote_keys = {
                (market, period) for market in STEADY_MARKETS for period in periods[:2]
            }
            quote_keys |= {
                (market, period)
                for market in ("CS", "HVY", "LGT")
                for period in periods
            }
            quote_keys |= {
                (self.choice(MARKETS), self.choice(periods)) for _ in range(10)
            }
            quote_keys |= {(self.choice(SPREADS), periods[0]) for _ in range(10)}
            for market, (label, start, end) in sorted(quote_keys):
                if self.random() < 0.02:
                    start, end = end, start
                if self.random() < 0.95:
                    values = (
                        self.or_null(v, 0.02) for v in (self.price(market), start, end)
                    )
                    yield day, market, label, *values

    def trade(self, ref_id: int) -> dict[str, object]:
        trade_ts = datetime.fromisoformat(self.choice(TRADE_DATES)) + timedelta(
            seconds=self.choice(TRADE_TIME_OFFSETS_SECONDS),
            microseconds=self.choice([0, 0, 0, 1, 500_000]),
        )
        periods = self.periods(trade_ts.date())
        is_hot_key = self.random() < 1 / 3
        market = (
            "HVY" if is_hot_key else self.choice([*MARKETS, "HVY/LGT", "HVY/LGT", ""])
        )
        is_typical = is_hot_key or self.random() < 0.3
        label, start, end = periods[0] if is_typical else self.choice(periods)
        day_before_start = start - timedelta(1)
        start, end = self.usually(
            (start, end), (start, start), (end, start), (day_before_start, start)
        )
        has_duplicate_price = is_hot_key and self.random() < 0.6
        values = {
            "market": market,
            "delivery_point": self.choice(["Hub", 'Côte "Nord", est', None]),
            "carrier": self.choice(["Trunk", "Lateral"]),
            "price_index": self.choice(["Fixed", "Month average"]),
            "instrument": label,
            "start_date": start,
            "end_date": end,
            "volume": 1000 if is_typical else self.choice(VOLUMES),
            "trade_uom": "M3" if is_typical else self.choice(UNITS),
            "price": Decimal(-15) if has_duplicate_price else self.price(market),
            "trade_ts": trade_ts,
            "trade_type": self.choice(
                ["Physical", "Physical", "Financial", "physical"]
            ),
            "settlement": self.choice(["Bilateral", "Cleared"]),
        }
        return {"ref_id": ref_id} | {
            name: self.or_null(v, 0.02) for name, v in values.items()
        }

    def downloads(self, trades: list[dict]) -> Iterator[dict]:
        # Out-of-order arrival: the second export by timestamp is ingested before the first.
        export_times = [
            "2024-04-02 02:30",
            "2024-03-10 02:30",
            "2024-04-20 00:00",
            "2024-05-31 06:15",
        ]
        for export_index, exported_at in enumerate(export_times):
            exported_trades = [
                *self.sample(trades, 600),
                *self.sample(trades, 40),
                *trades[-1:] * 100,
            ]
            for position, trade in enumerate(exported_trades):
                if self.random() < 0.1:
                    trade = trade | {"price": self.price(trade["market"])}
                yield self.as_text(trade) | {
                    "ingest_seq": export_index * 10_000 + 3 * position,
                    "exported_at": exported_at,
                    "ref_id": self.or_null(trade["ref_id"], 0.02),
                }

    def as_text(self, trade: dict) -> dict:
        def format_us_date(day: date | None, time_format: str = "") -> str | None:
            text = (
                day and f"{day.month}/{day.day}/{day.year}{day.strftime(time_format)}"
            )
            return self.or_spoilt(text, MALFORMED_US_DATES)

        return {name: trade.get(name) for name in schemas.TRADES.names} | {
            "start_date": format_us_date(trade["start_date"]),
            "end_date": format_us_date(trade["end_date"]),
            "trade_ts": format_us_date(trade["trade_ts"], " %H:%M:%S"),
            "volume": self.or_spoilt(trade["volume"], EDGE_CASE_NUMBERS),
            "price": self.or_spoilt(trade["price"], EDGE_CASE_NUMBERS),
        }

    def settlement_lines(self) -> Iterator[tuple]:
        for day in _days("2024-02-27", "2024-03-29"):
            for delay_days in self.sample([1, 2, 9, 30], self.choice([0, 1, 2, 2, 3])):
                landed_at = datetime(day.year, day.month, day.day, 2, 30) + timedelta(
                    delay_days
                )
                first_line_number = 2 if self.random() < 0.04 else 1
                for line_number, text in enumerate(
                    self.settlement_file(day), first_line_number
                ):
                    yield day, landed_at, line_number, text

    def settlement_file(self, day: date) -> list[str]:
        header = self.sample(SETTLEMENT_HEADER, len(SETTLEMENT_HEADER))
        header = self.usually(
            header, header[1:], [*header, "Instrument", "Note"], odds=8
        )
        lines = [
            self.choice(
                [_format_csv_line(header), ",".join(f'"{name}"' for name in header)]
            )
        ]
        for _ in range(self.choice([0, 40, 40, 40, 40, 40, 40, 40])):
            market = self.choice(
                ["CS", "CS", "HVY", "LGT", 'Q"1, x', "", *self.sample(MARKETS, 2)]
            )
            label, start, end = self.choice(self.periods(day)[:3])
            settlement_date = self.usually(
                day, day - timedelta(1), day - timedelta(1), day.replace(year=224)
            )
            fields = {
                "Settlement Date": self.or_spoilt(settlement_date, MALFORMED_ISO_DATES),
                "Product": self.choice(
                    ["Heavy", 'Via 16" line, north', "é" * 3000, ""]
                ),
                "Product Code": market,
                "Instrument": label,
                "Instrument Start Date": self.or_spoilt(start, MALFORMED_ISO_DATES),
                "Instrument End Date": self.or_spoilt(end, MALFORMED_ISO_DATES),
                "Settlement Price": self.or_spoilt(
                    self.price(market), EDGE_CASE_NUMBERS
                ),
            }
            row = [fields.pop(name, "x") for name in header]
            lines.append(
                self.usually(
                    _format_csv_line(row), _format_csv_line(row[:7]), "", " ", odds=40
                )
            )
        if self.random() < 0.15:
            lines.append(
                self.choice(['a,"cut off', 'a,b"c', '"a"b,c', "," * len(header)])
            )
        return ["<html>", "Try again later"] if self.random() < 0.04 else lines

    def index_row(self) -> tuple:
        start = self.choice([date(1950, 1, 1), date(2023, 12, 1), date(2024, 2, 1)])
        end = self.choice([date(2023, 12, 14), date(2024, 2, 16), date(9999, 12, 31)])
        as_of = self.choice([date(2023, 12, 8), date(2024, 2, 9), end])
        numeric_fields = [
            self.or_spoilt(x, EDGE_CASE_NUMBERS)
            for x in (12, "1500.25", 7, self.price(None))
        ]
        date_fields = [
            self.or_spoilt(day, MALFORMED_ISO_DATES) for day in (start, end, as_of)
        ]
        window_label = (
            "Some month" if start.year < 2000 else f"{_month(start, 1):%B %Y}"
        )
        return (
            self.or_null(self.choice(STEADY_MARKETS)),
            *numeric_fields,
            window_label,
            *date_fields,
        )

    def parties(self, ref_id: int) -> tuple:
        return (
            ref_id,
            self.or_null(self.randrange(6), 0.1),
            self.or_null(self.randrange(6), 0.1),
        )

    def production_report(self) -> tuple:
        return (
            self.or_null(self.randrange(15)),
            self.or_null(
                self.choice(["2024-01-01", "2024-03-01", "2024-03-15", "2030-01-01"])
            ),
            self.or_null(
                self.choice(["HVY", "LGT", "CS", "～", "😀", "Unquoted"]), 0.2
            ),
            self.or_null(
                self.choice([0.0, 900.5, 900.5, 4e6, float("nan"), float("-inf")])
            ),
            self.or_null(self.choice(["2023-12-20", "2024-04-10"]), 0.3),
        )

    def benchmark_quotes(self) -> Iterator[tuple]:
        for day in _days("2023-10-25", "2023-12-20") + _days(
            "2024-01-03", "2024-03-25"
        ):
            for _ in range(6):
                series = self.choice(BENCHMARKS), self.choice(BENCHMARK_PERIODS)
                yield self.or_null(day), *series, self.or_null(self.price("CS"), 0.1)

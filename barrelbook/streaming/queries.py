"""Queries that run each stream over a snapshot's landed data, using a fresh scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barrelbook.calendars.queries import roll_calendar
from barrelbook.plans.reports import MONTHLY_VOLUMES, update_monthly_volumes
from barrelbook.plans.spot import rebuild_spot
from barrelbook.sources.snapshot import snapshot_warehouse, stream_table
from barrelbook.storage.warehouse import ROLL_CALENDAR, SPOT, TRADES, Warehouse
from barrelbook.streaming import activity, alerts, prices, trades

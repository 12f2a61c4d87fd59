"""The daily trips report: trips per day, start station name, user type and rental methods."""

import datetime as dt
import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import DateType, LongType, StringType

from keywharf import files
from keywharf.functions.dates import truncate_date
from keywharf.operators.counting import RowCount
from keywharf.operators.filters import drop_null_keys, filter_month
from keywharf.plans.trips.cleaning import count_trips, trip_date, trip_month
from keywharf.plans.trips.stations import with_rental_methods
from keywharf.schemas import TimePartitioning, TableSpec
from keywharf.sinks.datasets import export_csv, is_published, read_csv
from keywharf.sources.tables import TableRef, scan_table
from keywharf.workspace import ScratchSpace

log = logging.getLogger(__name__)

REPORT_SPEC = TableSpec(
    "station_daily_trips",
    {
        "trip_date": DateType(),
        "start_station_name": StringType(),
        "usertype": StringType(),
        "rental_methods": StringType(),
        "trip_count": LongType(),
    },
    keys=("trip_date", "start_station_name", "usertype", "rental_methods"),
    period=TimePartitioning("trip_date", "day"),
)

# Trips with a null in any of these columns are excluded from the report.
REQUIRED_COLUMNS = ("starttime", "start_station_name", "usertype")

GROUP_BY_COLUMNS = ("start_station_id", "start_station_name", "usertype")


def build_report_from_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the report from ``trip_count`` pre-aggregated by ``trip_date`` and ``GROUP_BY_COLUMNS``."""
    return (
        with_rental_methods(counts, stations)
        .groupBy(*REPORT_SPEC.keys)
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def build_daily_report(
    trips: DataFrame, stations: DataFrame, require_station_id: bool = False
) -> DataFrame:
    """Build the report from ``trips``, including those with a null station id unless ``require_station_id`` is set.

    Trips are aggregated before the station join to avoid skew: even the busiest station has only a few rows per day.
    """
    required = (
        (*REQUIRED_COLUMNS, "start_station_id")
        if require_station_id
        else REQUIRED_COLUMNS
    )
    return build_report_from_counts(
        count_trips(drop_null_keys(trips, required), trip_date(), *GROUP_BY_COLUMNS),
        stations,
    )


def report_name(month: dt.date) -> str:
    """Return the name under which a month's report is published."""
    return f"{REPORT_SPEC.name}_{month.year:04d}-{month.month:02d}"


def read_reports(
    spark: SparkSession, folder: str, months: Sequence[dt.date]
) -> DataFrame:
    """Read the published reports for the given months."""
    return read_csv(
        spark,
        [f"{folder}/{report_name(month)}" for month in months],
        REPORT_SPEC.schema,
    )


class PublishedReport(NamedTuple):
    """The output path and input row counts of a published report."""

    path: str
    trips_read: int
    stations_read: int


def publish_month(
    spark: SparkSession,
    trips: TableRef,
    stations: TableRef,
    month: dt.date,
    folder: str,
    require_station_id: bool = False,
) -> PublishedReport:
    """Publish one month's report as sorted CSV, overwriting any previous version. Reruns are idempotent."""
    trips_read = RowCount(filter_month(scan_table(spark, trips), "starttime", month))
    stations_read = RowCount(scan_table(spark, stations))
    report = build_daily_report(trips_read.rows, stations_read.rows, require_station_id)
    path = export_csv(report, folder, report_name(month), order_by=REPORT_SPEC.keys)
    published = PublishedReport(path, trips_read.value, stations_read.value)
    log.info("published %s from %d trip rows and %d station rows", *published)
    return published


def list_published_months(spark: SparkSession, folder: str) -> list[dt.date]:
    """List the months that have a fully written report in ``folder``."""
    prefix = f"{REPORT_SPEC.name}_"
    return [
        dt.date.fromisoformat(f"{name.removeprefix(prefix)}-01")
        for name in files.list_names(spark, folder)
        if re.fullmatch(rf"{prefix}\d{{4}}-\d\d", name)
        and is_published(spark, folder, name)
    ]


def backfill(
    spark: SparkSession,
    trips: TableRef,
    stations: TableRef,
    folder: str,
    require_station_id: bool = False,
) -> list[dt.date]:
    """Publish every missing or incomplete monthly report and return the backfilled months.

    Trips are scanned once for all missing months; only the small aggregated result is reread for each month.
    """
    pending_trips = scan_table(spark, trips).where(
        ~trip_month().isin(list_published_months(spark, folder))
    )
    with ScratchSpace(spark, "backfill") as scratch:
        counts = scratch.keep(
            build_daily_report(
                pending_trips, scan_table(spark, stations), require_station_id
            ),
            months=collect_set(truncate_date(col("trip_date"), "month").cast("string")),
        )
        months = sorted(
            dt.date.fromisoformat(month) for month in counts.figures["months"]
        )
        for month in months:
            month_report = filter_month(counts.rows, "trip_date", month)
            log.info(
                "published %s",
                export_csv(
                    month_report, folder, report_name(month), order_by=REPORT_SPEC.keys
                ),
            )
    return months

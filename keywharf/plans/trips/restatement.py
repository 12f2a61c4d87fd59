"""Restate a published report to include late-arriving trips."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from keywharf.operators.filters import drop_null_keys, filter_days
from keywharf.plans.trips.cleaning import trip_date
from keywharf.plans.trips.report import (
    REPORT_SPEC,
    REQUIRED_COLUMNS,
    build_daily_report,
)
from keywharf.sinks.datasets import stage_increment
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.workspace import WriteResult


def _is_late(cutoff: dt.date) -> Column:
    return col("load_date").isNotNull() & (col("load_date") > lit(cutoff))


def write_initial_report(
    report: KeyedTable, trips: DataFrame, stations: DataFrame, cutoff: dt.date
) -> None:
    """Write the report from trips loaded on or before ``cutoff``, including those with a null load date."""
    report.merge(build_daily_report(trips.where(~_is_late(cutoff)), stations))


def merge_late_trips(
    report: KeyedTable, trips: DataFrame, stations: DataFrame, cutoff: dt.date
) -> WriteResult:
    """Upsert the report rows affected by trips loaded after ``cutoff`` and return the changes.

    The change set is stored alongside the report, under the version number that it produces.

    Days with late-arriving trips are recomputed rather than incremented, so the merge is idempotent.
    Other days are neither read nor rewritten.
    """
    late_trips = drop_null_keys(trips, REQUIRED_COLUMNS).where(_is_late(cutoff))
    # Safe to collect: one row per calendar day, regardless of trip volume.
    affected_days = [
        row.trip_date for row in late_trips.select(trip_date()).distinct().collect()
    ]
    published = filter_days(
        report.read(), "trip_date", affected_days
    ).withColumnRenamed("trip_count", "old_count")
    changes = stage_increment(
        build_daily_report(filter_days(trips, "starttime", affected_days), stations)
        .join(published, list(REPORT_SPEC.keys), "left")
        .select(
            *REPORT_SPEC.keys, zeroifnull("old_count").alias("old_count"), "trip_count"
        )
        .where(col("old_count") != col("trip_count")),
        f"{report.path}/restatements",
        f"version={report.version + 1}",
    )
    report.merge(changes.rows)
    return changes

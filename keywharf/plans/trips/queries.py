"""Entry points for the bike hire jobs and analyses, run against a folder of source tables."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keywharf.functions.dates import truncate_date
from keywharf.operators.filters import filter_month
from keywharf.plans.trips import (
    audits,
    cleaning,
    clusters,
    conditions,
    demand,
    durations,
    estimates,
    forecast,
    network,
    report,
    restatement,
    riders,
)
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sources.tables import (
    Source,
    TableRef,
    as_view,
    extract,
    read_table,
    read_tables,
    table_ref,
)
from keywharf.workspace import make_unique_path

REPORT_MONTH = dt.date(2016, 8, 1)
FIRST_PUBLISHED_DATE = dt.date(2016, 8, 31)
TRAINING_CUTOFF = dt.date(2016, 9, 1)
FORECAST_START = dt.date(2016, 9, 17)

MONTHLY_TRIPS_SQL = """
    SELECT * FROM IDENTIFIER(:table)
    WHERE starttime >= CAST(:month AS TIMESTAMP_NTZ) AND starttime < CAST(add_months(:month, 1) AS TIMESTAMP_NTZ)
"""


def _read_trips(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "bike_trips")


def _read_trips_and_stations(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_tables(spark, source, "bike_trips", "bike_stations")


def _get_report_inputs(source: Source) -> tuple[TableRef, TableRef]:
    return table_ref(source, "bike_trips"), table_ref(source, "bike_stations")


def station_daily_trips(
    spark: SparkSession, source: Source, month: dt.date = REPORT_MONTH
) -> DataFrame:
    """Publish a month's daily trips report as CSV and return the published rows."""
    folder = make_unique_path(spark, "reports")
    report.publish_month(spark, *_get_report_inputs(source), month, folder)
    return report.read_reports(spark, folder, [month])


def station_daily_trips_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill one CSV report per month of trip history and return all published rows."""
    folder = make_unique_path(spark, "reports")
    reports = report.read_reports(
        spark, folder, report.backfill(spark, *_get_report_inputs(source), folder)
    )
    return reports.select(
        truncate_date(col("trip_date"), "month").alias("report_month"), "*"
    )


def late_trip_restatement(
    spark: SparkSession,
    source: Source,
    month: dt.date = REPORT_MONTH,
    cutoff: dt.date = FIRST_PUBLISHED_DATE,
) -> DataFrame:
    """Write a month's report as of ``cutoff``, merge late-arriving trips and return the changed rows."""
    trips, stations = _read_trips_and_stations(spark, source)
    month_trips = filter_month(trips, "starttime", month)
    table = KeyedTable(spark, make_unique_path(spark, "report"), report.REPORT_SPEC)
    restatement.write_initial_report(table, month_trips, stations, cutoff)
    return restatement.merge_late_trips(table, month_trips, stations, cutoff).rows


def scan_query(
    spark: SparkSession, source: Source, month: dt.date = REPORT_MONTH
) -> DataFrame:
    """Extract a month of raw trips using a SQL query parameterized by table and month."""
    with as_view(_read_trips(spark, source)) as table:
        return extract(
            spark,
            MONTHLY_TRIPS_SQL,
            table,
            make_unique_path(spark, "extract"),
            month=month,
        ).rows


def drop_null_keys(
    spark: SparkSession, source: Source, required: Sequence[str] = ("start_station_id",)
) -> DataFrame:
    """Deduplicate trips, drop those with a null in any ``required`` column, then write and return the result."""
    return cleaning.write_clean_trips(
        _read_trips(spark, source), make_unique_path(spark, "clean"), required=required
    ).rows


def trip_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each month's source row count against duplicate, unreportable and reported trips."""
    return audits.compute_monthly_row_counts(*_read_trips_and_stations(spark, source))


def undefined_rental_methods_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the start stations with undefined rental methods and the reason for each."""
    return audits.find_undefined_rental_methods(
        *_read_trips_and_stations(spark, source)
    )


def station_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """List each station's name history, since the report splits renamed stations and merges those sharing a name."""
    return audits.build_name_history(_read_trips(spark, source))


def trip_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trip ingestion lag in days, to help decide when a month's report can be published."""
    return audits.compute_arrival_lag(_read_trips(spark, source))


def near_copy_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find near-duplicate trips, which the report counts more than once because they differ in some column."""
    return audits.find_near_duplicates(_read_trips(spark, source))


def top_stations_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the ten busiest start stations per day and user type."""
    return demand.get_top_stations(_read_trips(spark, source))


def trip_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips and bikes for every combination of month, user type and rental methods."""
    return demand.compute_subtotals(*_read_trips_and_stations(spark, source))


def station_rolling_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Build a gap-filled daily series per station with a 7-day rolling sum and week-over-week change."""
    return demand.compute_rolling_demand(_read_trips(spark, source))


def station_hourly_net_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hourly net flow of bikes (arrivals minus departures) per station."""
    return demand.compute_hourly_net_flow(_read_trips(spark, source))


def station_route_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the trip count, median duration and distance for each route."""
    return network.build_route_matrix(*_read_trips_and_stations(spark, source))


def bike_relocations(spark: SparkSession, source: Source) -> DataFrame:
    """Find the bikes that were relocated between consecutive rides."""
    return network.find_relocations(_read_trips(spark, source))


def overlapping_rides(spark: SparkSession, source: Source) -> DataFrame:
    """Find the rides that start before the same bike's earlier rides have ended."""
    return network.find_overlapping_rides(_read_trips(spark, source))


def station_flow_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score stations by PageRank over the rides between them."""
    return network.compute_station_pagerank(_read_trips(spark, source))


def trips_with_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each trip with the latest weather observation near its start station as of its start time."""
    return conditions.with_weather(
        *read_tables(spark, source, "bike_trips", "bike_stations", "stored_weather")
    )


def approx_bikes_per_station(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct bike count for each start station, per month and overall."""
    return estimates.estimate_bikes_per_station(_read_trips(spark, source))


def approx_trip_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of durations per start station and user type."""
    return estimates.estimate_duration_quantiles(_read_trips(spark, source))


def approx_heavy_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the routes that account for at least 0.1 percent of all raw trip rows."""
    return estimates.find_frequent_routes(_read_trips(spark, source))


def forecast_station_demand(
    spark: SparkSession, source: Source, start: dt.date = FORECAST_START
) -> DataFrame:
    """Forecast two weeks of departures per station and return them alongside the actuals."""
    return forecast.forecast_demand(_read_trips(spark, source), start).rows


def impute_usertype(
    spark: SparkSession, source: Source, learn_before: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that the rider is a casual customer for holdout and unlabelled trips."""
    return riders.impute_user_types(_read_trips(spark, source), learn_before).rows


def predict_trip_duration(
    spark: SparkSession, source: Source, learn_before: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of holdout trips from their route and user type."""
    return durations.predict_durations(
        *_read_trips_and_stations(spark, source), learn_before
    ).rows


def cluster_stations_by_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Group stations into three clusters by hourly usage profile."""
    return clusters.cluster_by_usage(_read_trips(spark, source))

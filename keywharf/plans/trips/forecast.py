"""Forecast daily departures per station.

A forecast is the network-wide average trip count for that day of the week, multiplied by the station's share.
Stations have separate shares for working days and weekends, and history is exponentially weighted by recency.
"""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from keywharf.plans.trips.cleaning import is_weekend
from keywharf.plans.trips.demand import count_daily_departures
from keywharf.workspace import ScratchSpace, make_unique_path, write_and_read

log = logging.getLogger(__name__)

HALF_LIFE_DAYS = 28
BASELINE_DAYS = 28

# Smoothing prior: with fewer trips than this, a station's weekend or working-day share stays near its overall share.
PRIOR_TRIPS = 5.0


class ForecastResult(NamedTuple):
    """Forecast rows, with the RMSE of the model and of the baseline (each station's recent mean)."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def _recency_weight(start: dt.date) -> Column:
    return F.pow(0.5, datediff(lit(start), "trip_date") / HALF_LIFE_DAYS)


def _aggregate_network_by_weekday(
    history: DataFrame, history_days: int, start: dt.date
) -> DataFrame:
    """Return the network's weighted mean trips per weekday, with the weighted weekend or working-day total."""
    calendar = history.sparkSession.range(1, history_days + 1).select(
        date_sub(lit(start), col("id").cast("int")).alias("trip_date")
    )
    history_with_calendar = history.select("trip_date", "trip_count").unionByName(
        calendar, allowMissingColumns=True
    )
    weekday_totals = history_with_calendar.groupBy(
        weekday("trip_date").alias("weekday"), is_weekend("trip_date")
    ).agg(
        zeroifnull(F.sum(col("trip_count") * _recency_weight(start))).alias("trips"),
        F.sum(when(col("trip_count").isNull(), _recency_weight(start))).alias("days"),
    )
    return weekday_totals.select(
        "weekday",
        (col("trips") / col("days")).alias("network_per_day"),
        expr("sum(trips) OVER (PARTITION BY is_weekend)").alias("network_on_such_days"),
    )


def _build_station_profiles(history: DataFrame, start: dt.date) -> DataFrame:
    weighted_trips = col("trip_count") * _recency_weight(start)
    is_recent = datediff(lit(start), "trip_date") <= BASELINE_DAYS
    return history.groupBy("start_station_id").agg(
        F.sum(when(is_weekend("trip_date"), weighted_trips).otherwise(0.0)).alias(
            "on_weekends"
        ),
        F.sum(when(is_weekend("trip_date"), 0.0).otherwise(weighted_trips)).alias(
            "on_working_days"
        ),
        (F.sum(when(is_recent, col("trip_count")).otherwise(0)) / BASELINE_DAYS).alias(
            "baseline"
        ),
    )


def _expected_trips(network_trips: float | None) -> Column:
    """Return the forecast expression, falling back to the baseline for days of the week with no history."""
    share = try_divide(col("on_weekends") + col("on_working_days"), lit(network_trips))
    day_type_trips = when(is_weekend("trip_date"), col("on_weekends")).otherwise(
        col("on_working_days")
    )
    lift = (day_type_trips + PRIOR_TRIPS) / (
        share * col("network_on_such_days") + PRIOR_TRIPS
    )
    return coalesce(col("network_per_day") * share * lift, "baseline")


def forecast_demand(
    trips: DataFrame, start: dt.date, horizon_days: int = 14
) -> ForecastResult:
    """Train on trips before ``start`` and forecast ``horizon_days`` days for every station in the training data."""
    spark = trips.sparkSession
    is_history = col("trip_date") < lit(start)
    with ScratchSpace(spark, "daily-departures") as scratch:
        departures = scratch.keep(
            count_daily_departures(trips),
            history_days=greatest(datediff(lit(start), F.min("trip_date")), lit(0)),
            network_trips=F.sum(
                when(is_history, col("trip_count") * _recency_weight(start))
            ),
        )
        history = departures.rows.where(is_history)
        network = _aggregate_network_by_weekday(
            history, departures.figures["history_days"], start
        )
        forecast_dates = sequence(
            lit(start), lit(start + dt.timedelta(days=horizon_days - 1))
        )
        scored = (
            _build_station_profiles(history, start)
            .withColumn("trip_date", explode(forecast_dates))
            .withColumn("weekday", weekday("trip_date"))
            .join(network, "weekday", "left")
            .join(departures.rows, ["start_station_id", "trip_date"], "left")
            .select(
                "start_station_id",
                "trip_date",
                zeroifnull("trip_count").alias("actual_trips"),
                _expected_trips(departures.figures["network_trips"]).alias(
                    "forecast_trips"
                ),
                "baseline",
            )
        )
        write_result = write_and_read(
            scored,
            make_unique_path(spark, "forecast"),
            model_error=sqrt(
                avg(F.pow(col("forecast_trips") - col("actual_trips"), 2))
            ),
            baseline_error=sqrt(avg(F.pow(col("baseline") - col("actual_trips"), 2))),
        )
    log.info(
        "forecast %d station days; root mean squared errors: %s",
        write_result.row_count,
        write_result.figures,
    )
    return ForecastResult(write_result.rows.drop("baseline"), **write_result.figures)

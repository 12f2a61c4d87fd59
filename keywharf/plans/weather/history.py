"""Aggregations and quality checks on the weather history. A location is a country code, longitude and latitude."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    mode,
    nullif,
    when,
)

from keywharf.functions.arrays import split_labels
from keywharf.functions.dates import floor_divide, interval_literal, to_day
from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.medians import with_neighbour_median_bounds
from keywharf.operators.ordered import (
    compute_slice_boundaries,
    max_preceding,
    previous_row,
    sliced_window,
)
from keywharf.schemas import LOCATION_KEY
from keywharf.workspace import materialize


def _to_hundredths(degrees: Column) -> Column:
    return (degrees * 100).cast("bigint")


def _rounded_mean(column: str) -> Column:
    """Return the mean rounded to two decimals, half away from zero. Rounding ``avg`` would round twice."""
    total = _to_hundredths(F.sum(column))
    count = nullif(F.count(column), lit(0))
    magnitude = floor_divide(2 * F.abs(total) + count, 2 * count)
    return (
        when(total < 0, -magnitude).otherwise(magnitude).cast("decimal(7,0)") / 100
    ).cast("decimal(5,2)")


def build_daily_summary(weather: DataFrame) -> DataFrame:
    """Compute the extremes, mean temperature and most frequent description per location and day."""
    return weather.groupBy(*LOCATION_KEY, to_day(col("dt")).alias("obs_date")).agg(
        F.count("*").alias("observations"),
        F.min("temp_min").alias("low_temp"),
        F.max("temp_max").alias("high_temp"),
        _rounded_mean("temp").alias("mean_temp"),
        F.max("wind_speed").alias("max_wind_speed"),
        mode(nullif("weather_desc", lit("")), deterministic=True).alias("main_desc"),
    )


def get_latest_conditions(
    weather: DataFrame, stale_after: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Return each location's latest row, flagged stale if it lags the overall latest by more than ``stale_after``."""
    max_dt = weather.agg(F.max("dt")).scalar()
    return latest_by_key(weather, LOCATION_KEY, "dt").withColumn(
        "is_stale", max_dt - col("dt") > interval_literal(stale_after)
    )


def find_observation_gaps(
    weather: DataFrame, longer_than: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Find gaps exceeding ``longer_than`` between consecutive observations at each location."""
    gap = col("dt") - col("before.dt")
    return (
        sliced_window(
            weather.select(*LOCATION_KEY, "dt"),
            LOCATION_KEY,
            ["dt"],
            {"before": previous_row("dt")},
        )
        .where(gap > interval_literal(longer_than))
        .select(
            *LOCATION_KEY,
            col("before.dt").alias("gap_start"),
            col("dt").alias("gap_end"),
            gap.cast("bigint").alias("gap_seconds"),
        )
    )


def sessionize_conditions(
    weather: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Group consecutive observations into sessions per location and condition label.

    A session ends at an observation without the label or at a gap longer than ``max_gap``.
    """
    conditions = weather.select(*LOCATION_KEY, "dt", "weather_desc")
    boundaries = materialize(
        compute_slice_boundaries(conditions, LOCATION_KEY, ["dt"]), "place-cuts"
    )
    previous_has_label = array_contains(
        split_labels(col("before.weather_desc")), col("label")
    )
    same_session = (
        col("dt") - col("before.dt") <= interval_literal(max_gap)
    ) & previous_has_label
    labelled = (
        sliced_window(
            conditions,
            LOCATION_KEY,
            ["dt"],
            {"before": previous_row("dt", "weather_desc")},
            cuts=boundaries,
        )
        .withColumn("label", explode(split_labels(col("weather_desc"))))
        .select(
            *LOCATION_KEY,
            "label",
            "dt",
            when(same_session, None).otherwise(col("dt")).alias("begins"),
        )
    )
    window_exprs = {"began": max_preceding(col("begins"))}
    return (
        sliced_window(
            labelled, [*LOCATION_KEY, "label"], ["dt"], window_exprs, cuts=boundaries
        )
        .groupBy(
            *LOCATION_KEY, "label", coalesce("begins", "began").alias("spell_start")
        )
        .agg(F.max("dt").alias("spell_end"), F.count("*").alias("observations"))
    )


def detect_temperature_spikes(
    weather: DataFrame,
    degrees: float = 15,
    radius: dt.timedelta = dt.timedelta(hours=24),
    min_neighbours: int = 3,
) -> DataFrame:
    """Find temperatures more than ``degrees`` from the median of the location's other readings within ``radius``."""
    readings = weather.where(col("temp").isNotNull()).select(
        *LOCATION_KEY, "dt", "temp", _to_hundredths(col("temp")).alias("hundredths")
    )
    median = (
        (col("lower_middle") + col("upper_middle")).cast("decimal(7,0)") / 200
    ).cast("decimal(6,3)")
    return (
        with_neighbour_median_bounds(
            readings,
            LOCATION_KEY,
            "dt",
            "hundredths",
            radius,
            quiet_span=math.floor(degrees * 100),
        )
        .select(*LOCATION_KEY, "dt", "temp", median.alias("median_temp"), "neighbours")
        .where(
            (col("neighbours") >= min_neighbours)
            & (F.abs(col("temp") - col("median_temp")) > degrees)
        )
    )

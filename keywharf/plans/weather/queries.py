"""Query entry points that run the weather load and analyses on a directory of source tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from keywharf.plans.weather import geocoding, history, load, observations
from keywharf.schemas import WEATHER
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sources.tables import Source, read_table, read_tables
from keywharf.workspace import make_unique_path

LOAD_INPUTS = ("city_requests", "geocode_responses", "weather_responses")


def _read_stored_weather(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "stored_weather")


def _create_target_table(spark: SparkSession, source: Source) -> KeyedTable:
    return KeyedTable(
        spark,
        make_unique_path(spark, "weather"),
        WEATHER,
        initial=_read_stored_weather(spark, source),
    )


def load_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the listed cities' observations into the weather history and return the updated table."""
    target = _create_target_table(spark, source)
    load.load_weather(*read_tables(spark, source, *LOAD_INPUTS), target)
    return target.read()


def load_weather_all_or_nothing(spark: SparkSession, source: Source) -> DataFrame:
    """Load only the weather runs with no invalid rows and return the audit log of all runs."""
    run_log = load.load_valid_runs(
        *read_tables(spark, source, *LOAD_INPUTS), _create_target_table(spark, source)
    ).rows
    return run_log.drop("refused_for")


def geocode_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Join each listed city to its best geocoding candidate, keeping unmatched cities."""
    return geocoding.resolve_cities(
        *read_tables(spark, source, "city_requests", "geocode_responses")
    )


def geocode_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find cities whose geocoded coordinates changed, which splits their weather history across locations."""
    return geocoding.detect_point_drift(read_table(spark, source, "geocode_responses"))


def flatten_weather_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each usable weather response into one row."""
    return observations.flatten_responses(
        read_table(spark, source, "weather_responses")
    )


def weather_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Write the weather responses that fail validation and return their rejection reasons."""
    responses = read_table(spark, source, "weather_responses")
    return observations.write_rejected_responses(
        responses, make_unique_path(spark, "weather-rejects")
    ).drop("body")


def weather_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find observations that were returned again with different values, and the columns that changed."""
    return observations.find_revisions(read_table(spark, source, "weather_responses"))


def weather_daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weather observations by location and day."""
    return history.build_daily_summary(_read_stored_weather(spark, source))


def latest_weather(
    spark: SparkSession, source: Source, stale_hours: float = 24
) -> DataFrame:
    """Return each location's latest observation and whether it is stale."""
    return history.get_latest_conditions(
        _read_stored_weather(spark, source), dt.timedelta(hours=stale_hours)
    )


def weather_gaps(spark: SparkSession, source: Source, hours: float = 6) -> DataFrame:
    """Find gaps in each location's history that exceed a threshold (six hours by default)."""
    return history.find_observation_gaps(
        _read_stored_weather(spark, source), dt.timedelta(hours=hours)
    )


def weather_condition_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize observations by location and weather condition, such as rain or mist."""
    return history.sessionize_conditions(_read_stored_weather(spark, source))


def weather_temperature_spikes(
    spark: SparkSession, source: Source, degrees: float = 15
) -> DataFrame:
    """Find temperature outliers relative to the rolling median of neighbouring readings."""
    return history.detect_temperature_spikes(
        _read_stored_weather(spark, source), degrees
    )

"""Load weather observations, rejecting either individual rows or entire runs."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, sort_array, when

from keywharf.operators.joins import anti_join
from keywharf.operators.nested import union_all
from keywharf.plans.loading import (
    LoadReport,
    OnInvalid,
    is_unusable_response,
    load_increment,
    merge_runs,
    stage_and_validate,
)
from keywharf.plans.weather.geocoding import filter_to_listed_cities
from keywharf.plans.weather.observations import weather_increment
from keywharf.schemas import WEATHER
from keywharf.sinks.datasets import stage_increment
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.workspace import WriteResult

log = logging.getLogger(__name__)


def load_weather(
    cities: DataFrame,
    geocodes: DataFrame,
    responses: DataFrame,
    target: KeyedTable,
    on_invalid: OnInvalid = "reject",
) -> LoadReport:
    """Upsert the listed cities' observations. Rows with duplicate keys in a run are rejected even if identical."""
    return load_increment(
        filter_to_listed_cities(cities, geocodes, weather_increment(responses)),
        target,
        on_invalid,
    )


def _build_run_log(
    runs: DataFrame,
    valid: DataFrame,
    invalid: DataFrame,
    inserts: DataFrame,
    existing: DataFrame,
) -> DataFrame:
    """Build one audit row per run from its valid rows, invalid rows and newly inserted keys."""
    flagged = union_all(
        [
            runs.select("run_at"),
            valid.selectExpr("run_at", "true AS is_valid"),
            inserts.selectExpr("run_at", "true AS is_inserted"),
            invalid.select("run_at", "reason"),
        ]
    )
    run_stats = flagged.groupBy("run_at").agg(
        count("is_valid").alias("valid_rows"),
        count("is_inserted").alias("inserted"),
        count("reason").alias("invalid_rows"),
        sort_array(collect_set("reason")).alias("reasons"),
    )
    is_applied = col("invalid_rows") == 0
    # This unpartitioned window processes only one row per run, not the observations.
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("run_at"))
    return run_stats.select(
        "run_at",
        (col("valid_rows") + col("invalid_rows")).alias("increment_rows"),
        "invalid_rows",
        is_applied.alias("applied"),
        "inserted",
        when(is_applied, col("valid_rows") - col("inserted"))
        .otherwise(0)
        .alias("replaced"),
        (cumulative_inserts + existing.agg(count("*")).scalar()).alias("table_rows"),
        when(~is_applied, col("reasons")).alias("refused_for"),
    )


def load_valid_runs(
    cities: DataFrame, geocodes: DataFrame, responses: DataFrame, target: KeyedTable
) -> WriteResult:
    """Load only runs with no invalid rows, and return the written audit log of all runs.

    The log's ``refused_for`` column lists why a run was rejected; the invalid rows are saved in the target's rejects.
    A run's validity does not depend on the target, and each key is inserted by the first valid run containing it,
    so validating and merging all runs in one batch is equivalent to applying them sequentially.
    """
    validated = stage_and_validate(
        filter_to_listed_cities(cities, geocodes, weather_increment(responses)), target
    )
    existing = target.read()
    invalid = validated.rejects.where(~is_unusable_response())
    valid_run_rows = anti_join(validated.accepted, invalid, ["run_at"])
    first_seen = valid_run_rows.groupBy(*WEATHER.keys).agg(
        F.min("run_at").alias("run_at")
    )
    inserts = first_seen.join(existing, list(WEATHER.keys), "left_anti")
    run_log = stage_increment(
        _build_run_log(responses, validated.accepted, invalid, inserts, existing),
        f"{target.path}/run_log",
        f"load={target.version + 1}",
        refused=count_if(~col("applied")),
    )
    merge_runs(valid_run_rows, target, validated.periods)
    log.info(
        "refused %d of %d weather runs; see %s",
        run_log.figures["refused"],
        run_log.row_count,
        run_log.path,
    )
    return run_log

"""Tests for physical plan properties that affect performance on large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from keywharf import workspace
from keywharf.operators.joins import lookup_join
from keywharf.operators.merge import upsert
from keywharf.plans.music.albums import album_increment
from keywharf.plans.weather.observations import weather_increment
from keywharf.registry import discover_queries
from keywharf.schemas import ARTISTS
from keywharf.session import changed_settings
from keywharf.sources.tables import read_table
from tests.support import get_executed_plan

LOW_SKEW_THRESHOLD_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(spark, data_dir):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda name: get_executed_plan(discover_queries()[name](spark, data_dir))


def test_month_filter_is_pushed_down_as_range(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(starttime.*LessThan\(starttime",
        plan_of("filter_month"),
    )


def test_delivery_report_prunes_payload_column(plan_of):
    assert "payload" not in plan_of("delivery_report")


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_artists_per_genre"))


@pytest.mark.parametrize(
    ("increment", "log"),
    [
        (album_increment, "album_responses"),
        (weather_increment, "weather_responses"),
    ],
)
def test_increment_parses_json_once_without_python_udfs(
    spark, data_dir, increment, log
):
    plan = get_executed_plan(
        increment(read_table(spark, data_dir, log)).where(col("reason").isNull())
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "trips_with_weather",
        "artist_collaborations",
        "latest_weather",
        "suggest_missing_genres",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_small_upsert_does_not_shuffle_target(spark, data_dir):
    target_df = read_table(spark, data_dir, "stored_artists")
    assert "hashpartitioning" not in get_executed_plan(
        upsert(target_df, target_df.where("popularity > 50"), ARTISTS.keys)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, how):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(
        skewed_df,
        skewed_df.groupBy("key").agg(F.min("value").alias("lowest")),
        ["key"],
        how,
    )
    with changed_settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max(struct("*")))
        )


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.make_unique_path(configured_session, "step").startswith(
        "hdfs:///shared/keywharf-step-"
    )


def test_window_without_skew_uses_no_join(plan_of):
    assert "Join" not in plan_of("weather_gaps")


def test_weather_spells_scan_table_once_after_computing_split_points(plan_of):
    assert plan_of("weather_condition_spells").count("stored_weather.parquet") == 1


def test_deduplication_does_not_shuffle_unused_columns(plan_of):
    plan = re.sub(
        r"xxhash64\(.*?, 42\)", "fingerprint", plan_of("station_rolling_demand")
    )
    first_shuffle = re.findall(r"Exchange hashpartitioning.*", plan)[-1]
    station_col, _day_col, *other_cols = re.findall(r"(\w+)#", first_shuffle)
    assert (station_col, other_cols) == (
        "start_station_id",
        ["fingerprint", "fingerprint"],
    )


def test_reason_filter_does_not_duplicate_casts(spark, data_dir):
    increment_df = weather_increment(read_table(spark, data_dir, "weather_responses"))
    assert get_executed_plan(increment_df.where("reason IS NULL")).count(
        "try_cast"
    ) == get_executed_plan(increment_df).count("try_cast")

"""Approximate statistics from mergeable per-task sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from keywharf.operators.counting import group_count
from keywharf.operators.dedupe import distinct_rows
from keywharf.operators.filters import drop_null_keys
from keywharf.plans.trips.cleaning import ROUTE_KEY, trip_month

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# At this size a KLL sketch has a rank error below 0.07 percent with 99 percent confidence.
_KLL_SIZE = 4096

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_bikes_per_station(trips: DataFrame) -> DataFrame:
    """Estimate distinct bikes per start station, monthly and overall. The overall row has a null month."""
    monthly_sketches = (
        drop_null_keys(trips, ["starttime", "start_station_id", "bikeid"])
        .groupBy("start_station_id", trip_month())
        .agg(hll_sketch_agg("bikeid", _HLL_BITS).alias("bikes"))
    )
    grouping_sets = [["start_station_id", "trip_month"], ["start_station_id"]]
    return monthly_sketches.groupingSets(
        grouping_sets, "start_station_id", "trip_month"
    ).agg(hll_sketch_estimate(hll_union_agg("bikes")).alias("approx_bikes"))


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive durations per start station and user type.

    Each estimate is an observed duration, because the sketch stores 64-bit integers without loss of precision.
    """
    group_columns = ("start_station_id", "usertype")
    valid_trips = drop_null_keys(trips, group_columns).where(col("tripduration") > 0)
    sketches = (
        distinct_rows(valid_trips, keep=[*group_columns, "tripduration"])
        .groupBy(*group_columns)
        .agg(
            count("*").alias("trip_count"),
            kll_sketch_agg_bigint("tripduration", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
        for name, q in _QUANTILES.items()
    ]
    return sketches.select(*group_columns, "trip_count", *quantiles)


def find_frequent_routes(
    trips: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the routes with at least ``1 / support_denominator`` of all raw trip rows, and their row counts.

    Route cardinality is bounded by the number of station pairs, so partial aggregates are as small as a sketch
    would be and give exact counts in a single scan.
    """
    counts = group_count(trips, ROUTE_KEY, "approx_trips")
    total_count = counts.agg(F.sum("approx_trips")).scalar()
    return counts.where(col("approx_trips") * support_denominator >= total_count)

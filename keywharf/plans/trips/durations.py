"""Trip duration prediction.

Log duration is modelled as a linear function of distance and user type, plus a per-route correction that is
shrunk towards zero for routes with few trips. The log scale limits the influence of outliers such as multi-day
rentals, so predictions target the typical duration rather than the mean.
"""

import datetime as dt
import logging
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from keywharf.operators.dedupe import distinct_rows
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.joins import enrich_left_join
from keywharf.plans.trips.cleaning import CUSTOMER, ROUTE_KEY, starts_before
from keywharf.plans.trips.network import with_distance
from keywharf.workspace import ScratchSpace, make_unique_path, write_and_read

log = logging.getLogger(__name__)

# Approximate undocking and docking overhead, expressed as an equivalent riding distance.
HANDLING_KM = 0.2

# Trip count at which a route's correction gets half weight. Routes without a distance use a weaker prior.
PRIOR_TRIPS = 10.0
PRIOR_TRIPS_WITHOUT_DISTANCE = 0.5

# Fallback prediction when there is no training data, and the range that predictions are clipped to.
DEFAULT_SECONDS = 600.0
SECONDS_RANGE = (1.0, 1e9)

_RIDGE_PENALTY = 1e-3


class PredictionResult(NamedTuple):
    """Holdout predictions, with the median absolute errors of the model and the training-median baseline."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def _is_customer() -> Column:
    return col("usertype").eqNullSafe(CUSTOMER).alias("is_customer")


def _linear_features() -> list[Column]:
    """Return the linear model's features. Distance is uninformative for round trips, so its term is zeroed."""
    is_round_trip = col("start_station_id") == col("end_station_id")
    is_distance_missing = ~is_round_trip & col("distance_km").isNull()
    log_distance = when(is_round_trip | is_distance_missing, 0.0).otherwise(
        F.log(col("distance_km") + HANDLING_KM)
    )
    return [
        feature.cast("double")
        for feature in (
            lit(1),
            log_distance,
            is_round_trip,
            is_distance_missing,
            col("is_customer"),
        )
    ]


def _normal_equations() -> Column:
    """Aggregate the weighted least squares normal equations into one small augmented matrix."""
    features = _linear_features()
    columns = [*features, col("log_seconds") - math.log(DEFAULT_SECONDS)]
    weighted_features = [col("trips") * feature for feature in features]
    return array(
        *[
            array(*[F.sum(row * column) for column in columns])
            for row in weighted_features
        ]
    )


def _linear_prediction(equations: list[list[float | None]]) -> Column:
    matrix = np.nan_to_num(np.array([list(row) for row in equations], dtype=float))
    weights = np.linalg.solve(
        matrix[:, :-1] + _RIDGE_PENALTY * np.eye(len(matrix)), matrix[:, -1]
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(_linear_features(), weights, strict=True)
    )
    return sum(terms, lit(math.log(DEFAULT_SECONDS)))


def _compute_route_corrections(
    routes: DataFrame, linear_prediction: Column
) -> DataFrame:
    prior = when(F.max("distance_km").isNull(), PRIOR_TRIPS_WITHOUT_DISTANCE).otherwise(
        PRIOR_TRIPS
    )
    residual_sum = F.sum(col("trips") * (col("log_seconds") - linear_prediction))
    return routes.groupBy(*ROUTE_KEY).agg(
        (residual_sum / (F.sum("trips") + prior)).alias("correction")
    )


def _median_absolute_error(predicted: Column) -> Column:
    return percentile_approx(
        when(col("tripduration") > 0, F.abs(predicted - col("tripduration"))), 0.5
    )


def predict_durations(
    trips: DataFrame, stations: DataFrame, training_cutoff: dt.date
) -> PredictionResult:
    """Train on trips before ``training_cutoff`` and add ``predicted_seconds`` to trips on or after it."""
    spark = trips.sparkSession
    valid_trips = drop_null_keys(trips, ["starttime", *ROUTE_KEY])
    training_trips = valid_trips.where(
        starts_before(training_cutoff) & (col("tripduration") > 0)
    )
    output_columns = ("starttime", "bikeid", *ROUTE_KEY, "tripduration")
    holdout_trips = distinct_rows(
        valid_trips.where(~starts_before(training_cutoff)),
        keep=[*output_columns, _is_customer()],
    )
    training_metrics = Observation()
    route_stats = (
        distinct_rows(training_trips, keep=[*ROUTE_KEY, _is_customer(), "tripduration"])
        .observe(
            training_metrics,
            percentile_approx(col("tripduration").cast("double"), 0.5).alias("median"),
        )
        .groupBy(*ROUTE_KEY, "is_customer")
        .agg(count("*").alias("trips"), avg(F.log("tripduration")).alias("log_seconds"))
    )
    with ScratchSpace(spark, "route-durations") as scratch:
        routes = scratch.keep(
            with_distance(route_stats, stations), equations=_normal_equations()
        )
        linear_prediction = _linear_prediction(routes.figures["equations"])
        baseline = (
            training_metrics.get["median"] if routes.row_count else DEFAULT_SECONDS
        )

        enriched_trips = enrich_left_join(
            with_distance(holdout_trips, stations),
            _compute_route_corrections(routes.rows, linear_prediction),
            ROUTE_KEY,
        )
        min_seconds, max_seconds = (lit(seconds) for seconds in SECONDS_RANGE)
        predicted = greatest(
            min_seconds,
            least(max_seconds, exp(linear_prediction + zeroifnull("correction"))),
        )
        write_result = write_and_read(
            enriched_trips.select(
                *output_columns, predicted.alias("predicted_seconds")
            ),
            make_unique_path(spark, "durations"),
            model_error=_median_absolute_error(col("predicted_seconds")),
            baseline_error=_median_absolute_error(lit(baseline)),
        )
    log.info(
        "predicted %d durations; median absolute errors: %s",
        write_result.row_count,
        write_result.figures,
    )
    return PredictionResult(write_result.rows, **write_result.figures)

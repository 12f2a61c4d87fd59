"""Impute missing user types by classifying riders as casual customers or subscribers.

The model is naive Bayes: each feature adds its log-likelihood ratio in the training data to the log odds.
Training needs only label counts per feature and category, so it takes a single pass regardless of trip volume.
"""

import datetime as dt
import json
import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    from_json,
    get,
    hour,
    lit,
    log2,
    posexplode,
    struct,
    zeroifnull,
)

from keywharf.operators.dedupe import distinct_rows
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.joins import enrich_left_join
from keywharf.plans.trips.cleaning import (
    CUSTOMER,
    SUBSCRIBER,
    is_weekend,
    starts_before,
)
from keywharf.workspace import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Station aside, no feature has more categories than a 64-bit duration has log2 buckets: few enough to inline in the plan.
_NUM_CATEGORIES = 65

# Smoothing pseudo-count per category, split by class prior, so that rare categories have little effect on the odds.
PRIOR_TRIPS = 30

# Number of score histogram bins used to compute ROC AUC.
SCORE_STEPS = 10_000


class ImputationResult(NamedTuple):
    """Scored trips, with the ROC AUC on the labelled subset."""

    rows: DataFrame
    area_under_roc: float | None


def _is_labelled() -> Column:
    return col("usertype").isNotNull() & col("usertype").isin(SUBSCRIBER, CUSTOMER)


def _user_type_counts() -> list[Column]:
    return [
        count_if(col("usertype") == usertype) for usertype in (CUSTOMER, SUBSCRIBER)
    ]


def _categorical_features() -> dict[str, Column]:
    """Return all features except the station, encoded as category indices with 0 for missing values."""
    features = {
        "hour": hour("starttime") + 24 * is_weekend("starttime").cast("int"),
        "no_birth_year": col("birth_year").isNull(),
        "returns_to_start": col("start_station_id") == col("end_station_id"),
        "duration": floor(log2("tripduration")),
    }
    return {
        name: zeroifnull(value.cast("int") + 1).alias(name)
        for name, value in features.items()
    }


def _null_safe_station_key() -> Column:
    """Wrap the start station id in a struct to form a null-safe join key."""
    return struct("start_station_id").alias("station")


def _count_labels_by_feature(
    training_trips: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Count ``customers`` and ``subscribers`` per feature index (``trait``) and ``category``. The station is last."""
    categories = training_trips.select(
        "usertype", posexplode(array(*feature_names, "start_station_id"))
    )
    label_counts = categories.groupBy("pos", "col").agg(*_user_type_counts())
    return label_counts.toDF("trait", "category", "customers", "subscribers")


def _fit_log_odds(
    label_counts: DataFrame, feature_names: list[str]
) -> tuple[Column, DataFrame]:
    """Fit the model and return a log-odds expression over the features, plus an additive ``shift`` per ``station``."""
    counts = np.zeros((len(feature_names), _NUM_CATEGORIES, 2))
    for feature_index, category, *class_counts in label_counts.where(
        col("trait") < len(feature_names)
    ).collect():
        counts[feature_index, category] = class_counts

    class_totals = counts[0].sum(axis=0) + 1
    prior_customers, prior_subscribers = (
        PRIOR_TRIPS * class_totals / class_totals.sum()
    ).tolist()
    prior_log_odds = float(np.log(class_totals[0] / class_totals[1]))
    log_ratios = (
        np.log(
            (counts[..., 0] + prior_customers) / (counts[..., 1] + prior_subscribers)
        )
        - prior_log_odds
    )
    # Passing each array as JSON adds one literal to the query plan; a Python list would add hundreds.
    lookup_tables = [
        from_json(lit(json.dumps(log_ratio.round(9).tolist())), "array<double>")
        for log_ratio in log_ratios
    ]
    log_odds = sum(
        (
            get(table, col(name))
            for name, table in zip(feature_names, lookup_tables, strict=True)
        ),
        lit(prior_log_odds),
    )

    station_counts = label_counts.where(
        col("trait") == len(feature_names)
    ).withColumnRenamed("category", "start_station_id")
    log_ratio = (
        F.log(
            (col("customers") + prior_customers)
            / (col("subscribers") + prior_subscribers)
        )
        - prior_log_odds
    )
    return log_odds, station_counts.select(
        _null_safe_station_key(), log_ratio.alias("shift")
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC with customers as the positive class, or return ``None`` if either class is absent."""
    histogram = scored.groupBy(floor(col("customer_probability") * SCORE_STEPS)).agg(
        *_user_type_counts()
    )
    _, customers, subscribers = (
        np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3).T
    )
    pair_count = customers.sum() * subscribers.sum()
    return (
        float(customers @ (np.cumsum(subscribers) - subscribers / 2) / pair_count)
        if pair_count
        else None
    )


def impute_user_types(trips: DataFrame, training_cutoff: dt.date) -> ImputationResult:
    """Train on labelled trips before ``training_cutoff`` and predict ``customer_probability`` for all other trips."""
    features = _categorical_features()
    valid_trips = drop_null_keys(trips, ["starttime"])
    is_training = _is_labelled() & starts_before(training_cutoff)
    training_trips = distinct_rows(
        valid_trips.where(is_training),
        keep=["usertype", "start_station_id", *features.values()],
    )
    output_columns = (
        "starttime",
        "bikeid",
        "start_station_id",
        "tripduration",
        "usertype",
    )
    trips_to_score = distinct_rows(
        valid_trips.where(~is_training), keep=[*output_columns, *features.values()]
    )

    with ScratchSpace(trips.sparkSession, "rider-tallies") as scratch:
        log_odds, station_log_ratios = _fit_log_odds(
            scratch.keep(_count_labels_by_feature(training_trips, list(features))).rows,
            list(features),
        )
        probability = 1 / (1 + exp(-log_odds - zeroifnull("shift")))
        enriched_trips = enrich_left_join(
            trips_to_score, station_log_ratios, {"station": _null_safe_station_key()}
        )
        scored = materialize(
            enriched_trips.select(
                *output_columns, probability.alias("customer_probability")
            ),
            "user-types",
        )
    imputation = ImputationResult(scored, area_under_roc(scored))
    log.info(
        "area under the ROC curve on the labelled later trips: %s",
        imputation.area_under_roc,
    )
    return imputation

"""Shared load steps: stage the increment, validate it, quarantine invalid rows and upsert the rest.

An increment has the target's columns plus metadata: ``response_id`` and ``run_at`` record a row's lineage,
``reason`` is its rejection reason (null if valid), and ``body`` holds a rejected row's raw response where that
helps to repair it. An increment may span multiple load runs, which are applied together: keys must be unique within
a run, and the latest run takes precedence.
"""

import logging
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from keywharf.functions.keys import all_not_null
from keywharf.operators.counting import (
    NULL_KEY,
    DUPLICATE_KEY,
    InvalidRowsError,
    find_key_violations,
)
from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.joins import anti_join, semi_join
from keywharf.schemas import TableSpec
from keywharf.sinks.datasets import stage_increment
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sources.responses import UNUSABLE_REASONS

log = logging.getLogger(__name__)

OnInvalid = Literal["reject", "fail"]


class LoadReport(NamedTuple):
    """Response and row counts for a load, and the path to its rejected rows."""

    unusable_responses: int
    rows_rejected: int
    rows_accepted: int
    rejects_path: str


class ValidatedIncrement(NamedTuple):
    """A staged increment split into accepted and rejected rows, with the target periods it affects."""

    accepted: DataFrame
    rejects: DataFrame
    periods: list[str]
    report: LoadReport


def is_unusable_response() -> Column:
    """Return whether an increment row represents an entire response that could not be read."""
    return col("reason").isNotNull() & col("reason").isin(*UNUSABLE_REASONS)


def null_key_reason(spec: TableSpec) -> Column:
    """Return ``null_key`` if any of the table's key columns is null; otherwise null."""
    return when(~all_not_null(spec.keys), NULL_KEY)


def deduplicate_increment(increment: DataFrame) -> DataFrame:
    """Deduplicate identical rows within a run, keeping the lowest ``response_id``. All unusable responses are kept."""
    dedupe_columns = [name for name in increment.columns if name != "response_id"]
    unusable_id = when(is_unusable_response(), col("response_id")).alias("_apart")
    return (
        increment.groupBy(*dedupe_columns, unusable_id)
        .agg(F.min("response_id").alias("response_id"))
        .select(increment.columns)
    )


def find_rejected_rows(increment: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that already have a rejection reason, plus all remaining rows with a duplicate key within a run."""
    candidates = increment.where(col("reason").isNull())
    key_violations = find_key_violations(candidates, spec.keys, within=["run_at"])
    duplicates = semi_join(
        candidates, key_violations, ["run_at", *spec.keys]
    ).withColumn("reason", lit(DUPLICATE_KEY))
    return increment.where(col("reason").isNotNull()).unionByName(duplicates)


def stage_and_validate(increment: DataFrame, target: KeyedTable) -> ValidatedIncrement:
    """Stage the increment and its rejects alongside the target, which is created if absent but not modified."""
    spec = target.spec
    target.create_if_absent()
    staged = stage_increment(
        increment,
        target.path,
        "staging",
        periods=target.periods_where(isnull("reason")),
    )
    rejects = stage_increment(
        find_rejected_rows(staged.rows, spec),
        f"{target.path}/rejects",
        f"load={target.version + 1}",
        unusable=count_if(is_unusable_response()),
    )
    duplicates = rejects.rows.where(col("reason") == DUPLICATE_KEY)
    accepted = anti_join(
        staged.rows.where(col("reason").isNull()), duplicates, ["run_at", *spec.keys]
    )
    unusable_count = rejects.figures["unusable"]
    report = LoadReport(
        unusable_count,
        rejects.row_count - unusable_count,
        staged.row_count - rejects.row_count,
        rejects.path,
    )
    return ValidatedIncrement(
        accepted.select("run_at", *spec.columns),
        rejects.rows,
        staged.figures["periods"],
        report,
    )


def merge_runs(accepted: DataFrame, target: KeyedTable, periods: list[str]) -> None:
    """Upsert each key's row from its latest run, which is equivalent to applying the runs in order."""
    target.upsert_changes(latest_by_key(accepted, target.spec.keys, "run_at"), periods)


def load_increment(
    increment: DataFrame, target: KeyedTable, on_invalid: OnInvalid = "reject"
) -> LoadReport:
    """Load an increment. With ``on_invalid="fail"``, any rejected row aborts the load before the target changes."""
    if on_invalid not in ("reject", "fail"):
        raise ValueError(f"on_invalid must be 'reject' or 'fail', not {on_invalid!r}")
    accepted, _, periods, report = stage_and_validate(increment, target)
    if report.rows_rejected and on_invalid == "fail":
        raise InvalidRowsError(
            f"{report.rows_rejected} rows do not fit {target.spec.name}; see {report.rejects_path}"
        )
    merge_runs(accepted, target, periods)
    log.info("loaded %s: %s", target.spec.name, report)
    return report

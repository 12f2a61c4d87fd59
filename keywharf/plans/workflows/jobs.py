"""Orchestrate the artist, album and weather loads and the downstream publish step."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from keywharf.files import plain_name
from keywharf.functions.dates import timestamp_ntz_literal
from keywharf.operators.dedupe import count_distinct_rows
from keywharf.operators.merge import changed_rows
from keywharf.plans.loading import LoadReport, OnInvalid
from keywharf.plans.messages.publish import ARTISTS_TOPIC, publish_snapshot
from keywharf.plans.music.albums import load_albums
from keywharf.plans.music.artists import load_artists
from keywharf.plans.weather.load import load_weather
from keywharf.plans.workflows.progress import (
    MAX_RETRIES,
    WAIT_TIMEOUT_SECONDS,
    ProgressTracker,
    with_retries,
)
from keywharf.schemas import ALBUMS, ARTISTS, WEATHER, TableSpec
from keywharf.sinks.database_copy import copy_table
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sinks.topics import DeliveryReport, Destination
from keywharf.sources.database import Database, DatabaseTable, scan_jdbc


class LoadSpec(NamedTuple):
    """The target table spec, load function and input table names for one load."""

    spec: TableSpec
    run: Callable[..., LoadReport]
    inputs: tuple[str, ...]


# Listed in execution order.
LOADS = {
    "artists": LoadSpec(ARTISTS, load_artists, ("search_requests", "search_responses")),
    "albums": LoadSpec(
        ALBUMS, load_albums, ("search_requests", "search_responses", "album_responses")
    ),
    "weather": LoadSpec(
        WEATHER,
        load_weather,
        ("city_requests", "geocode_responses", "weather_responses"),
    ),
}

# Logs whose runs are independent. Geocoding is excluded: a city's coordinates may come from any earlier run.
_PER_RUN_TABLES = ("search_responses", "album_responses", "weather_responses")


@dataclass(frozen=True)
class LoadJob:
    """A resumable execution of the loads. Rerunning with the same ``job_id`` skips completed loads.

    ``tables`` holds the request lists and response logs by name, and optionally ``stored_artists``,
    ``stored_albums`` and ``stored_weather`` to seed new targets. Targets are stored under ``warehouse``.
    ``runs_from`` filters out earlier runs, so that the cost of a recurring load does not grow with the logs.
    ``options`` holds extra keyword arguments per load, such as the album groups and market.
    """

    spark: SparkSession
    tables: Mapping[str, DataFrame | None]
    warehouse: str
    job_id: str
    on_invalid: OnInvalid = "reject"
    retries: int = MAX_RETRIES
    runs_from: dt.datetime | None = None
    options: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    @property
    def progress(self) -> ProgressTracker:
        """The tracker for this job's completed steps."""
        return ProgressTracker(
            self.spark, f"{self.warehouse}/jobs/{plain_name(self.job_id)}"
        )

    def target(self, name: str) -> KeyedTable:
        """Return the target table of the named load."""
        return KeyedTable(
            self.spark,
            f"{self.warehouse}/{name}",
            LOADS[name].spec,
            self.tables.get(f"stored_{name}"),
        )

    def run(self, names: Sequence[str] = tuple(LOADS)) -> None:
        """Run the pending loads in order, starting each only after the previous one succeeds."""
        for name in names:
            self.progress.once(f"{name}.started", partial(self._starting_version, name))
            self.progress.once(
                name, partial(with_retries, partial(self._load, name), self.retries)
            )

    def account(self, names: Sequence[str] = tuple(LOADS)) -> DataFrame:
        """Return one audit row per completed load, comparing its table before and after."""
        return reduce(
            DataFrame.unionByName, [self._account_for(name) for name in names]
        )

    def changes(self, name: str) -> DataFrame:
        """Return the rows that a completed load inserted or updated, excluding no-op updates."""
        return changed_rows(*self._rewritten(name), LOADS[name].spec.keys)

    def publish_artists(
        self,
        destination: Destination,
        topic: str = ARTISTS_TOPIC,
        wait_seconds: float = WAIT_TIMEOUT_SECONDS,
        changes_only: bool = False,
    ) -> DeliveryReport:
        """Wait for this job's artists load, then publish the resulting snapshot or only its changes.

        The load may run in another process.
        """
        load_result = self.progress.wait_for("artists", wait_seconds)
        artists = (
            self.changes("artists")
            if changes_only
            else self.target("artists").read(load_result["version"])
        )
        return with_retries(
            partial(publish_snapshot, artists, topic, destination), self.retries
        )

    def copy_to(
        self, database: Database, schema: str, names: Sequence[str] = tuple(LOADS)
    ) -> None:
        """Sync the table version written by each completed load to the database table of the same name."""
        for name in names:
            version = self.progress.result(name)["version"]
            copy_step = partial(
                copy_table,
                self.target(name),
                version,
                database,
                DatabaseTable(schema, name),
            )
            with_retries(copy_step, self.retries)
            self.progress.once(f"{name}.copied", lambda: None)

    def publish_copied_artists(
        self,
        database: Database,
        schema: str,
        destination: Destination,
        topic: str = ARTISTS_TOPIC,
        wait_seconds: float = WAIT_TIMEOUT_SECONDS,
    ) -> DeliveryReport:
        """Wait for this job's artists to be copied to the database, then publish the database table."""
        self.progress.wait_for("artists.copied", wait_seconds)
        artists = scan_jdbc(
            self.spark, database, DatabaseTable(schema, "artists")
        ).select(*ARTISTS.columns)
        return with_retries(
            partial(publish_snapshot, artists, topic, destination), self.retries
        )

    def _starting_version(self, name: str) -> int:
        target = self.target(name)
        target.create_if_absent()
        return target.version

    def _input(self, name: str) -> DataFrame:
        if self.runs_from and name in _PER_RUN_TABLES:
            return self.tables[name].where(
                col("run_at") >= timestamp_ntz_literal(self.runs_from)
            )
        return self.tables[name]

    def _load(self, name: str) -> dict:
        load, target = LOADS[name], self.target(name)
        report = load.run(
            *map(self._input, load.inputs),
            target,
            self.on_invalid,
            **self.options.get(name, {}),
        )
        return {**report._asdict(), "version": target.version}

    def _rewritten(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the old and new contents of the partitions that a completed load rewrote."""
        versions = (
            self.progress.result(f"{name}.started"),
            self.progress.result(name)["version"],
        )
        return self.target(name).differing_periods(*versions)

    def _account_for(self, name: str) -> DataFrame:
        """Build the audit row for one completed load.

        Loads never delete keys, so any old row missing from the new version was updated and no join is needed.
        """
        initial_snapshot = self.target(name).read(
            self.progress.result(f"{name}.started")
        )
        old, new = self._rewritten(name)
        combined = old.withColumn("is_new", lit(False)).unionByName(
            new.withColumn("is_new", lit(True))
        )
        change_counts = combined.agg(
            (count_if("is_new") - count_if(~col("is_new"))).alias("rows_added"),
            (count_distinct_rows(new) - count_if("is_new")).alias("rows_changed"),
        )
        return change_counts.select(
            lit(name).alias("table_name"),
            initial_snapshot.agg(count("*")).scalar().alias("rows_before"),
            lit(self.progress.result(name)["rows_rejected"])
            .cast("bigint")
            .alias("rows_rejected"),
            "rows_added",
            "rows_changed",
        ).withColumn("rows_after", col("rows_before") + col("rows_added"))

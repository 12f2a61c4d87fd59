"""Populate the response logs by fetching every listed request and its follow-up requests."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, sequence, when

from keywharf.functions.dates import timestamp_ntz_literal
from keywharf.plans.music.search import ITEM_TYPES, REQUEST_KEY, get_matched_artists
from keywharf.plans.weather.geocoding import (
    REQUESTED_POINT_COLUMNS,
    get_city_points,
    with_lookup_key,
)
from keywharf.schemas import SOURCE_TABLES
from keywharf.sinks.logs import append_to_log
from keywharf.sources.fetch import fetch_by_key
from keywharf.sources.responses import parse_usable_responses
from keywharf.sources.services import MusicService, WeatherService
from keywharf.sources.tables import read_table, table_path
from keywharf.workspace import ScratchSpace


@dataclass(frozen=True)
class Crawler:
    """Makes the API calls for one load run and appends the responses to the logs in ``data_dir``.

    At most ``tasks * calls_per_task`` calls run concurrently. A failed call is logged like any other, and only
    its own follow-up requests are skipped. Only one crawl may write to a log at a time.
    """

    data_dir: str
    run_at: dt.datetime
    tasks: int = 4
    calls_per_task: int = 1

    def music(self, requests: DataFrame, service: MusicService) -> None:
        """Run every search request with a valid item type, then fetch all album pages for the matched artists."""
        valid_requests = requests.where(col("item_type").isin(*ITEM_TYPES))
        searches = self._fetch(
            "search_responses", valid_requests, REQUEST_KEY, service.search
        )
        artists = get_matched_artists(searches).select(
            col("id").alias("requested_artist_id")
        )
        first_pages = self._fetch(
            "album_responses", artists, artists.columns, service.album_page
        )
        remaining_pages = _get_remaining_page_offsets(first_pages)
        self._fetch(
            "album_responses",
            remaining_pages,
            remaining_pages.columns,
            service.album_page,
        )

    def weather(self, cities: DataFrame, service: WeatherService) -> None:
        """Geocode every city, then fetch weather once per point. If geocoding fails, use the last known point."""
        self._fetch(
            "geocode_responses",
            with_lookup_key(cities),
            ["lookup_key"],
            service.geocode,
        )
        points = get_city_points(
            cities, read_table(cities.sparkSession, self.data_dir, "geocode_responses")
        )
        self._fetch(
            "weather_responses", points, REQUESTED_POINT_COLUMNS, service.observe
        )

    def _fetch(
        self,
        log_name: str,
        requests: DataFrame,
        keys: Sequence[str],
        fetch_fn: Callable[..., str],
    ) -> DataFrame:
        """Fetch the responses, append them to the log and return the appended rows."""
        with ScratchSpace(requests.sparkSession, log_name) as scratch:
            responses = fetch_by_key(
                requests,
                keys,
                fetch_fn,
                scratch.new_path(),
                self.tasks,
                self.calls_per_task,
            )
            run_responses = responses.withColumn(
                "run_at", timestamp_ntz_literal(self.run_at)
            )
            return append_to_log(
                run_responses,
                table_path(self.data_dir, log_name),
                SOURCE_TABLES[log_name],
                "response_id",
            ).rows


def _get_remaining_page_offsets(first_pages: DataFrame) -> DataFrame:
    """Compute the offsets of all pages after the first up front, so they can be fetched in parallel.

    If the first page has no positive ``limit``, its item count is used as the page size.
    """
    limit = col("answer.limit")
    total = col("answer.total")
    page_size = when(limit > 0, limit).otherwise(array_size("answer.items"))
    page_schema = "struct<items: array<struct<id: string>>, limit: int, total: int>"
    paginated = parse_usable_responses(first_pages, page_schema).where(
        (page_size > 0) & (total > page_size)
    )
    return paginated.select(
        "requested_artist_id",
        explode(sequence(page_size, total - 1, page_size)).alias("offset"),
    )

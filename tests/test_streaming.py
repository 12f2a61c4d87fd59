"""Tests for the streaming jobs across restarts, failures and replays."""

import os
import time
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keywharf.plans.trips.report import REPORT_SPEC
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sinks.topics import FolderDestination
from keywharf.streaming import jobs
from keywharf.streaming.arrivals import FileStreamSource
from tests.builders import (
    make_arrow_table,
    make_artist,
    at,
    make_message,
    make_observation,
    make_station,
    table,
    make_trip,
    make_weather_response,
)
from tests.support import fail_on_call, collect_sorted_rows


@pytest.fixture
def arrivals(tmp_path) -> FileStreamSource:
    (tmp_path / "landed").mkdir()
    return FileStreamSource(f"{tmp_path}/landed", f"{tmp_path}/checkpoint")


@pytest.fixture
def replay(arrivals) -> FileStreamSource:
    """Return a source with the same input directory and a new checkpoint, so all files are reprocessed."""
    return FileStreamSource(arrivals.folder, f"{arrivals.checkpoint}-again")


@pytest.fixture
def path(tmp_path) -> str:
    return f"{tmp_path}/output"


def write_input_file(
    arrivals: FileStreamSource, table_name: str, rows: list[dict], days_old: int = 0
) -> None:
    file_path = Path(arrivals.folder, f"{uuid.uuid4().hex}.parquet")
    mtime = time.time() - days_old * 86_400
    pq.write_table(make_arrow_table(table_name, rows), file_path)
    os.utime(file_path, (mtime, mtime))


def keep_report(spark, arrivals: FileStreamSource, path: str):
    return jobs.start_trips_report_stream(
        spark, arrivals, table(spark, "bike_stations", [make_station(1, "72")]), path
    )


# Stream name -> (source table, factory for the input row that adds result n, start function, result reader).
STREAMS = {
    "publish": (
        "stored_artists",
        lambda n: make_artist(f"a{n}", "rock"),
        lambda spark, arrivals, path: jobs.publish_new_rows(
            spark, arrivals, FolderDestination(path)
        ),
        lambda spark, path: FolderDestination(path).read(spark),
    ),
    "trips": (
        "bike_trips",
        lambda n: make_trip(f"2016-08-0{n}"),
        keep_report,
        jobs.read_trips_report,
    ),
    "delivery": (
        "sent_messages",
        lambda n: make_message(9 * n, None),
        jobs.keep_delivery_counts,
        jobs.read_delivery_counts,
    ),
    "weather": (
        "weather_responses",
        lambda n: make_weather_response(n, dt=n),
        jobs.keep_weather_history,
        jobs.read_weather_history,
    ),
    "artists": (
        "sent_messages",
        lambda n: make_message(n, make_artist(f"a{n}", "rock")),
        jobs.keep_artists_copy,
        jobs.read_artists_copy,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_new_file_with_old_mtime_is_processed(spark, arrivals, path, name):
    source_table, make_row, start_stream, read_result = STREAMS[name]
    for n, days_old in ((1, 0), (2, 30)):
        write_input_file(arrivals, source_table, [make_row(n)], days_old)
        start_stream(spark, arrivals, path).awaitTermination()
    assert read_result(spark, path).count() == 2


def test_late_trips_update_only_affected_state_and_partition(spark, arrivals, path):
    write_input_file(
        arrivals,
        "bike_trips",
        [make_trip(f"2016-08-0{n % 5 + 1}", bikeid=n) for n in range(5000)],
    )
    keep_report(spark, arrivals, path).awaitTermination()
    write_input_file(
        arrivals,
        "bike_trips",
        [make_trip("2016-08-03", bikeid=-n) for n in range(1, 11)],
    )
    (query := keep_report(spark, arrivals, path)).awaitTermination()

    [progress] = [batch for batch in query.recentProgress if batch.numInputRows]
    assert progress.numInputRows == 10
    state_row_counts = sorted(
        (state.numRowsUpdated, state.numRowsTotal) for state in progress.stateOperators
    )
    assert state_row_counts == [(1, 5), (10, 5010)]
    before_df, after_df = KeyedTable(spark, path, REPORT_SPEC).differing_periods(1, 2)
    assert (
        collect_sorted_rows(before_df, "trip_count"),
        collect_sorted_rows(after_df, "trip_count"),
    ) == ([(1000,)], [(1010,)])


def test_updates_are_merged_on_read_until_compaction(spark, arrivals, path):
    live_table = jobs.live_artists(spark, path)

    def count_by_popularity() -> list[tuple]:
        return collect_sorted_rows(
            jobs.read_artists_copy(spark, path).groupBy("popularity").count()
        )

    write_input_file(
        arrivals,
        "sent_messages",
        [make_message(n, make_artist(f"a{n}", "rock", 1)) for n in range(1000)],
    )
    jobs.keep_artists_copy(spark, arrivals, path).awaitTermination()
    assert live_table.fold() == 1
    partitions_before = live_table.table.folders()

    write_input_file(
        arrivals,
        "sent_messages",
        [make_message(1000 + n, make_artist(f"a{n}", "rock", 2)) for n in range(10)],
    )
    jobs.keep_artists_copy(spark, arrivals, path).awaitTermination()
    assert live_table.table.folders() == partitions_before
    assert spark.read.parquet(f"{path}/changes/0000000002").count() == 10
    assert count_by_popularity() == [(1, 990), (2, 10)]

    assert (live_table.fold(), live_table.fold(), len(live_table.folded_folders())) == (
        1,
        0,
        2,
    )
    assert count_by_popularity() == [(1, 990), (2, 10)]


def test_each_input_row_is_published_once(spark, arrivals, path):
    destination = FolderDestination(path)
    for rows in (
        [make_artist("a1", "rock"), make_artist("a1", "folk")],
        [make_artist("a2", "rock")],
        None,
    ):
        if rows:
            write_input_file(arrivals, "stored_artists", rows)
        jobs.publish_new_rows(spark, arrivals, destination).awaitTermination()
    assert collect_sorted_rows(destination.read(spark), "message_key") == [
        ("a1",),
        ("a1",),
        ("a2",),
    ]


def test_trips_are_counted_exactly_once_across_failure_restart_and_replay(
    spark, arrivals, replay, path
):
    stations_df = table(spark, "bike_stations", [make_station(1, "72")])

    def run_and_collect_counts(source: FileStreamSource) -> list[tuple]:
        jobs.start_trips_report_stream(
            spark, source, stations_df, path
        ).awaitTermination()
        return collect_sorted_rows(
            jobs.read_trips_report(spark, path).selectExpr(
                "month(trip_date)", "trip_count"
            )
        )

    assert run_and_collect_counts(arrivals) == []
    write_input_file(
        arrivals,
        "bike_trips",
        [make_trip("2016-09-30"), make_trip("2016-09-30"), make_trip(None)],
    )
    assert run_and_collect_counts(arrivals) == [(9, 1)]

    write_input_file(
        arrivals,
        "bike_trips",
        [
            make_trip("2016-09-30"),
            make_trip("2016-09-30", bikeid=None),
            make_trip("2016-07-01"),
        ],
    )
    with fail_on_call(KeyedTable, "merge", 1), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run_and_collect_counts(arrivals)
    assert run_and_collect_counts(arrivals) == [(7, 1), (9, 2)]
    assert run_and_collect_counts(replay) == [(7, 1), (9, 2)]


def test_late_messages_are_counted_in_their_event_time_window(spark, arrivals, path):
    write_input_file(
        arrivals, "sent_messages", [make_message(4, None), make_message(5000, None)]
    )
    write_input_file(
        arrivals,
        "sent_messages",
        [
            make_message(4, None),
            make_message(0, None, "timeout"),
            make_message(5, None),
        ],
    )
    rate_limited_source = FileStreamSource(
        arrivals.folder, arrivals.checkpoint, max_files_per_batch=1
    )
    jobs.keep_delivery_counts(spark, rate_limited_source, path).awaitTermination()
    assert [
        row[1:] for row in collect_sorted_rows(jobs.read_delivery_counts(spark, path))
    ] == [
        (at("2016-09-26 00:00"), 2, 1, 1, 0.5),
        (at("2016-09-26 00:05"), 1, 1, 0, 0.0),
        (at("2016-09-29 11:20"), 1, 1, 0, 0.0),
    ]


def test_out_of_order_response_does_not_overwrite_newer_data(
    spark, arrivals, replay, path
):
    initial_df = table(
        spark,
        "stored_weather",
        [
            make_observation("2016-08-01", "1"),
            make_observation("2023-11-14 22:13:20", "2"),
        ],
    )
    for responses, source in [
        ([make_weather_response(9, main={"temp": 9})], arrivals),
        (
            [
                make_weather_response(8, main={"temp": 8}),
                make_weather_response(10, main={"temp": 1000}),
            ],
            arrivals,
        ),
        ([], replay),
    ]:
        write_input_file(arrivals, "weather_responses", responses)
        jobs.keep_weather_history(spark, source, path, initial_df).awaitTermination()
        assert collect_sorted_rows(jobs.read_weather_history(spark, path), "temp") == [
            (Decimal(1),),
            (Decimal(9),),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{path}/rejects/batch=1"), "response_id", "reason"
    ) == [(10, "overflow")]


def test_latest_delivered_message_determines_entire_row(spark, arrivals, path):
    # The truncated JSON payload is intentionally malformed.
    first_batch = [
        make_message(5, {"id": "a1", "genres": "rock"}),
        make_message(6, '{"id": "a1", "gen'),
    ]
    second_batch = [
        make_message(4, make_artist("a1", "rock")),
        make_message(7, make_artist("a1", "rock"), "timeout"),
    ]
    for messages in (first_batch, second_batch):
        write_input_file(arrivals, "sent_messages", messages)
        jobs.keep_artists_copy(spark, arrivals, path).awaitTermination()
    assert collect_sorted_rows(jobs.read_artists_copy(spark, path)) == [
        ("a1", None, "rock", None, None)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{path}/rejects"), "reason", "payload"
    ) == [("malformed_payload", first_batch[1]["payload"])]

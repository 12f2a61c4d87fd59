"""Tests for publishing, backfilling and restating the daily trips report."""

import csv
import datetime as dt
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keywharf.plans.trips import cleaning, report, restatement
from keywharf.session import changed_settings
from keywharf.sinks import datasets
from keywharf.sinks.keyed_table import KeyedTable
from tests.awkward_tables import EDGE_CASE_STRINGS, write_tables
from tests.builders import make_df, make_station, table, make_trip
from tests.support import fail_on_call, collect_sorted_rows

JULY, AUGUST, SEPTEMBER = (dt.date(2016, month, 1) for month in (7, 8, 9))

TRIPS = [
    make_trip("2016-08-01 00:00"),
    make_trip("2016-08-01 00:00"),
    make_trip("2016-08-01 00:00", bikeid=2),
    make_trip(
        "2016-08-01 09:00",
        start_station_id=79,
        start_station_name=' Dock "B" ',
        usertype="Customer",
    ),
    make_trip(
        "2016-08-31 23:59:59",
        start_station_id=99,
        start_station_name="Dock C ",
        usertype="",
    ),
    make_trip(
        "2016-08-02 10:00",
        start_station_id=None,
        start_station_name="Dock D",
        usertype="Customer",
    ),
    make_trip("2016-08-02 11:00", usertype=None),
    make_trip("2016-07-31 23:59:59"),
    make_trip("2016-09-01 00:00"),
    make_trip(None),
]
STATIONS = [
    make_station(1, "72", "KEY, CARD"),
    make_station(2, "72"),
    make_station(3, "79", None),
    make_station(4, None),
    make_station(5, "ab-12"),
]

AUGUST_CSV = """\
trip_date,start_station_name,usertype,rental_methods,trip_count
2016-08-01," Dock ""B"" ",Customer,not_defined,1
2016-08-01,Dock A,Subscriber,"KEY, CARD",2
2016-08-02,Dock D,Customer,not_defined,1
2016-08-31,Dock C ,,not_defined,1
"""


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> tuple[str, str]:
    data_dir = write_tables(
        tmp_path_factory.mktemp("trips"),
        {"bike_trips": TRIPS, "bike_stations": STATIONS},
    )
    return f"{data_dir}/bike_trips.parquet", f"{data_dir}/bike_stations.parquet"


def read_part_files(path: str | Path) -> dict[str, str]:
    return {
        part.name: part.read_bytes().decode()
        for part in sorted(Path(path).glob("part-*"))
    }


def test_publish_month_writes_sorted_csv_and_overwrites_only_that_month(
    spark, sources, tmp_path
):
    july_path = report.publish_month(spark, *sources, JULY, str(tmp_path)).path
    july_files = read_part_files(july_path)
    datasets.export_csv(spark.range(3), str(tmp_path), report.report_name(AUGUST))

    result = report.publish_month(spark, *sources, AUGUST, str(tmp_path))
    assert list(read_part_files(result.path).values()) == [AUGUST_CSV]
    assert (result.trips_read, result.stations_read) == (7, 5)
    assert read_part_files(july_path) == july_files


def test_require_station_id_excludes_trips_with_null_station_id(
    spark, sources, tmp_path
):
    result = report.publish_month(
        spark, *sources, AUGUST, str(tmp_path), require_station_id=True
    )
    [text] = read_part_files(result.path).values()
    assert text.splitlines() == [
        line for line in AUGUST_CSV.splitlines() if "Dock D" not in line
    ]


def test_export_csv_sorts_globally_across_part_files(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        path = datasets.export_csv(
            spark.range(500).repartition(5), str(tmp_path), "numbers", order_by=["id"]
        )
    assert len(read_part_files(path)) > 1
    assert [
        int(line)
        for text in read_part_files(path).values()
        for line in text.split()[1:]
    ] == list(range(500))


@given(st.lists(st.text(), max_size=20))
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [
        (text, n, text)
        for n, text in enumerate(
            [*texts, *EDGE_CASE_STRINGS, '"', '""', "\0", "﻿a", "\r"]
        )
    ]
    schema = "first string, n int, last string"
    path = datasets.export_csv(
        make_df(spark, schema, rows),
        str(tmp_path_factory.mktemp("csv")),
        "texts",
        ["n"],
    )
    parsed_rows = [
        row
        for text in read_part_files(path).values()
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]
    assert parsed_rows == [[first, str(n), last] for first, n, last in rows]
    assert collect_sorted_rows(datasets.read_csv(spark, [path], schema)) == sorted(rows)


def test_publish_rejects_non_dataset_directories_and_invalid_names(spark, tmp_path):
    (tmp_path / "letters").mkdir()
    (tmp_path / "letters" / "note.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="note.txt"):
        datasets.publish_replace(spark.range(1), str(tmp_path), "letters")
    for name in ("", ".", "..", "letters/.."):
        with pytest.raises(ValueError, match="path segment"):
            datasets.publish_replace(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "letters" / "note.txt").exists()


def test_failed_publish_preserves_previous_dataset(spark, tmp_path):
    path = datasets.publish_replace(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stopped for the test"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('stopped for the test'), id) AS id"
        )
        datasets.publish_replace(failing_df, str(tmp_path), "numbers")
    with fail_on_call(datasets.files, "move", 2), pytest.raises(
        OSError, match="stopped"
    ):
        datasets.publish_replace(spark.range(9), str(tmp_path), "numbers")
    assert datasets.is_published(spark, str(tmp_path), "numbers")
    assert spark.read.parquet(path).count() == 3

    datasets.publish_replace(
        spark.read.parquet(path).where("id > 0"), str(tmp_path), "numbers"
    )
    [replaced_path] = (tmp_path / datasets.REPLACED_DIR).iterdir()
    assert (
        spark.read.parquet(path).count(),
        spark.read.parquet(str(replaced_path)).count(),
    ) == (2, 3)


def test_restaging_retains_replaced_data_and_leaves_dataset_intact_on_failure(
    spark, tmp_path
):
    staged = datasets.stage_increment(spark.range(3), str(tmp_path), "load=1")
    with pytest.raises(Exception, match="stopped for the test"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('stopped for the test'), id) AS id"
        )
        datasets.stage_increment(failing_df, str(tmp_path), "load=1")
    assert staged.rows.count() == 3

    restaged = datasets.stage_increment(
        staged.rows.where("id > 0"), str(tmp_path), "load=1"
    )
    assert (restaged.path, restaged.row_count, collect_sorted_rows(restaged.rows)) == (
        staged.path,
        2,
        [(1,), (2,)],
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "load", "id") == [
        (1, 1),
        (1, 2),
    ]
    assert (
        spark.read.parquet(
            *datasets.list_replaced_datasets(spark, str(tmp_path))
        ).count()
        == 3
    )


def test_backfill_resumes_after_failure(spark, sources, tmp_path):
    output_dir = str(tmp_path)
    with fail_on_call(datasets.files, "write_marker", 2), pytest.raises(
        OSError, match="stopped"
    ):
        report.backfill(spark, *sources, output_dir)
    july_files = read_part_files(tmp_path / report.report_name(JULY))

    assert report.backfill(spark, *sources, output_dir) == [AUGUST, SEPTEMBER]
    assert report.backfill(spark, *sources, output_dir) == []
    assert read_part_files(tmp_path / report.report_name(JULY)) == july_files
    assert list(read_part_files(tmp_path / report.report_name(AUGUST)).values()) == [
        AUGUST_CSV
    ]


def test_late_trips_rewrite_only_affected_partitions(spark, tmp_path):
    cutoff = dt.date(2016, 8, 31)
    late_trips = [
        make_trip(start, bikeid=9, load_date=SEPTEMBER)
        for start in ("2016-08-01", "2016-08-01", "2016-08-05")
    ]
    trips_df = table(spark, "bike_trips", TRIPS + late_trips)
    stations_df = table(spark, "bike_stations", STATIONS)
    report_table = KeyedTable(spark, str(tmp_path), report.REPORT_SPEC)
    restatement.write_initial_report(report_table, trips_df, stations_df, cutoff)
    partitions_before = report_table.folders()

    changes_df = restatement.merge_late_trips(
        report_table, trips_df, stations_df, cutoff
    ).rows
    partitions_after = report_table.folders()
    assert collect_sorted_rows(changes_df, "trip_date", "old_count", "trip_count") == [
        (AUGUST, 2, 3),
        (dt.date(2016, 8, 5), 0, 1),
    ]
    assert {
        day
        for day in partitions_after
        if partitions_after[day] != partitions_before.get(day)
    } == {"2016-08-01", "2016-08-05"}
    assert collect_sorted_rows(report_table.read()) == collect_sorted_rows(
        report.build_daily_report(trips_df, stations_df)
    )

    assert restatement.merge_late_trips(
        report_table, trips_df, stations_df, cutoff
    ).rows.isEmpty()
    assert report_table.folders() == partitions_after


def test_cleaning_reports_kept_and_dropped_row_counts(spark, tmp_path):
    result = cleaning.write_clean_trips(
        table(spark, "bike_trips", [*TRIPS, {}, {}]), str(tmp_path)
    )
    assert (result.kept, result.dropped_as_copies, result.dropped_for_null_key) == (
        8,
        2,
        2,
    )
    assert cleaning.write_clean_trips(result.rows, str(tmp_path), "again")[1:] == (
        8,
        0,
        0,
    )

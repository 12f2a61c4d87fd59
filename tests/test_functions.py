"""Tests for column expressions, using hand-computed cases and plain Python reference results."""

import datetime as dt
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from keywharf.functions import arrays, dates, documents, geo, keys
from tests.builders import at, make_df


def apply_column_function(spark, data_type: str, values: list, function) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_partial_dates_are_completed_by_format_then_validated(spark):
    cases = [
        ("1987", "1987-01-01", dt.date(1987, 1, 1)),
        ("1987-06", "1987-06-01", dt.date(1987, 6, 1)),
        ("2020-02-29", "2020-02-29", dt.date(2020, 2, 29)),
        ("\t 1987\n", "1987-01-01", dt.date(1987, 1, 1)),
        ("1582-10-10", "1582-10-10", dt.date(1582, 10, 10)),
        ("2021-02-30", "2021-02-30", None),
        ("1987-13", "1987-13-01", None),
        ("0000", "0000-01-01", None),
        *[
            (text, None, None)
            for text in ("1987-6-3", "1987-06-03T10", "١٩٨٧", "", None)
        ],
    ]
    raw, completed, parsed = map(list, zip(*cases, strict=True))
    assert (
        apply_column_function(spark, "string", raw, dates.complete_partial_date)
        == completed
    )
    assert (
        apply_column_function(spark, "string", completed, dates.complete_partial_date)
        == completed
    )
    assert (
        apply_column_function(spark, "string", completed, dates.parse_date_or_null)
        == parsed
    )
    assert (
        apply_column_function(
            spark,
            "string",
            ["1994-5-3", "1994", "1994-05-03\n"],
            dates.parse_date_or_null,
        )
        == [None] * 3
    )


def test_epoch_seconds_convert_to_utc_timestamps(spark):
    actual = apply_column_function(
        spark,
        "bigint",
        [0, -1, 1_457_836_200, 5_000_000_000, 2**62, None],
        dates.epoch_to_timestamp,
    )
    expected = [
        "1970-01-01",
        "1969-12-31 23:59:59",
        "2016-03-13 02:30",
        "2128-06-11 08:53:20",
        None,
        None,
    ]
    assert actual == [at(text) for text in expected]


@given(st.lists(st.datetimes(), max_size=30))
def test_timestamp_arithmetic_ignores_session_time_zone(spark, timestamps):
    timestamps = [*timestamps, at("2016-03-13 02:34:59.999999"), at("2016-11-06 01:30")]
    expected_micros = [
        dates.to_microseconds(ts - at("1970-01-01")) for ts in timestamps
    ]
    expected_starts = [
        ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
        for ts in timestamps
    ]
    five_minutes = dt.timedelta(minutes=5)
    assert (
        apply_column_function(spark, "timestamp_ntz", timestamps, dates.epoch_micros)
        == expected_micros
    )
    assert (
        apply_column_function(
            spark,
            "timestamp_ntz",
            timestamps,
            lambda ts: dates.window_start(ts, five_minutes),
        )
        == expected_starts
    )


def test_window_duration_must_evenly_divide_a_day(spark):
    with pytest.raises(ValueError, match="divides a day"):
        dates.window_start(col("time"), dt.timedelta(minutes=7))


def test_month_bounds_handle_year_end_and_short_months():
    assert dates.month_bounds(dt.date(2016, 12, 31)) == (
        dt.date(2016, 12, 1),
        dt.date(2017, 1, 1),
    )
    assert dates.month_bounds(dt.date(2015, 2, 1)) == (
        dt.date(2015, 2, 1),
        dt.date(2015, 3, 1),
    )


def test_ids_are_formatted_as_plain_decimal_strings(spark):
    assert apply_column_function(
        spark, "double", [72.0, 1e10, 7.5, None], keys.key_to_string
    ) == ["72", "10000000000", "7.5", None]
    assert apply_column_function(
        spark, "bigint", [2**63 - 1], keys.key_to_string
    ) == [str(2**63 - 1)]


def test_labels_join_and_split(spark):
    label_lists = [["Rain", None, "Mist", "Rain"], [], None]
    assert apply_column_function(
        spark, "array<string>", label_lists, arrays.join_labels
    ) == ["Rain, Mist, Rain", "", ""]
    assert apply_column_function(
        spark, "string", ["Rain, , Rain, a,b", "", None], arrays.split_labels
    ) == [["Rain", "a,b"], [], []]


def test_only_well_formed_json_is_parsed(spark):
    # These payloads are intentionally malformed.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    injections = [
        '{"a":1}],"x":[2',
        '{"a":1}],"closed":true} junk',
        '{"a":1}],"x":[{}',
        '{"a":1}],"x":null}} junk',
    ]
    injections += ['],"values":[{"a":1}', '{"a":1}]},"x":{"values":[{}']
    non_objects = ['[{"a": 1}]', "null", '""', "", None]
    payloads = [
        ' {"z": [], "\\u0061": 1}\n',
        "{}",
        *malformed,
        *injections,
        *non_objects,
    ]
    parsed = apply_column_function(
        spark,
        "string",
        payloads,
        lambda text: documents.parse_json_strict(text, "struct<a: double>"),
    )
    assert parsed == [(1.0,), (None,), *[None] * (len(payloads) - 2)]


def test_json_object_is_not_parsed_as_array(spark):
    parsed = apply_column_function(
        spark,
        "string",
        ['{"a": 1}', "[]"],
        lambda text: documents.parse_json_strict(text, "array<struct<a: int>>"),
    )
    assert parsed == [None, []]


@given(st.lists(st.none() | st.text(), min_size=1, max_size=30))
def test_json_encoding_round_trips_any_string(spark, texts):
    encoded = apply_column_function(
        spark, "string", texts, lambda text: documents.encode_json(struct(text))
    )
    assert [json.loads(payload) for payload in encoded] == [
        {"value": text} for text in texts
    ]


def test_great_circle_distances(spark):
    pairs = [
        [52.5, 13.4, 52.5, 13.4],
        [0, 0, 0, 180],
        [0, 179.5, 0, -179.5],
        [91, 0, 0, 0],
        [None, 0, 0, 0],
    ]
    distances = apply_column_function(
        spark,
        "array<double>",
        pairs,
        lambda p: geo.great_circle_km(geo.point(p[0], p[1]), geo.point(p[2], p[3])),
    )
    assert distances == [
        0.0,
        pytest.approx(20015.087),
        pytest.approx(111.19493),
        None,
        None,
    ]

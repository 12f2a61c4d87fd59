"""Tests for the generic operators, using hand-computed cases and plain Python equivalents."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import isnull
from pyspark.sql.types import CharType, DecimalType, StructType

from keywharf.operators import columns, counting, dedupe, filters, joins, merge, nested
from tests.builders import at, make_df
from tests.support import collect_sorted_rows

KEYED_VALUES = st.dictionaries(
    st.integers(0, 9), st.none() | st.integers(0, 3), max_size=8
)


def test_strict_and_lenient_column_selection(spark):
    df = make_df(spark, "a int, b int", [(1, 2)])
    assert collect_sorted_rows(columns.select_columns(df, ["b", "a"])) == [(2, 1)]
    assert columns.select_lenient(df, StructType.fromDDL("c date, a int")).dtypes == [
        ("c", "date"),
        ("a", "int"),
    ]
    with pytest.raises(ValueError, match=r"\['c', 'd'\]"):
        columns.select_columns(df, ["a", "c", "d"])


def test_rename_columns_allows_swaps_and_rejects_collisions(spark):
    df = make_df(spark, "a int, b int", [(1, 2)])
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    with pytest.raises(ValueError, match="collide"):
        columns.rename_columns(df, {"a": "B"})


def test_conform_types_rounds_pads_and_flags_invalid_values(spark):
    df = make_df(
        spark,
        "n int, code string, speed double",
        [(1, "D", -2.675), (2, "DEU", 99.994), (3, "DEU", 99.995), (4, None, None)],
    )
    assert collect_sorted_rows(
        columns.conform_types(df, {"code": CharType(2), "speed": DecimalType(4, 2)})
    ) == [
        (1, "D ", Decimal("-2.68"), None),
        (2, "DEU", Decimal("99.99"), "too_long"),
        (3, "DEU", None, "overflow"),
        (4, None, None, None),
    ]


def test_flatten_structs_names_columns_by_path_and_rejects_collisions(spark):
    flat_df = nested.flatten_structs(
        spark.sql(
            "SELECT named_struct('b', named_struct('c.d', 1), 'e', array(2)) AS a"
        )
    )
    assert flat_df.first().asDict() == {"a_b_c.d": 1, "a_e": [2]}
    with pytest.raises(ValueError, match="a_b"):
        nested.flatten_structs(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS A_b"))


def test_concat_batches_handles_different_schemas(spark):
    old_df = spark.sql(
        "SELECT array(named_struct('a', 1), named_struct('a', 1)) AS items"
    )
    new_df = spark.sql("SELECT array(named_struct('b', 3, 'a', 2)) AS items")
    assert collect_sorted_rows(nested.concat_batches([old_df, new_df], "items")) == [
        (1, None),
        (1, None),
        (2, 3),
    ]


def test_filter_days_keeps_only_listed_days(spark):
    timestamps = [at(f"2016-08-0{day} 23:59:59") for day in (1, 2, 3, 4)]
    df = make_df(spark, "time timestamp_ntz", [(ts,) for ts in [*timestamps, None]])
    days = [dt.date(2016, 8, 1), dt.date(2016, 8, 3)]
    assert collect_sorted_rows(filters.filter_days(df, "time", days)) == [
        (timestamps[0],),
        (timestamps[2],),
    ]
    assert filters.filter_days(df, "time", []).isEmpty()


def test_distinct_rows_deduplicates_on_all_columns_before_projection(spark):
    string_pairs = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("a ", "bc"),
        (None, None),
    ]
    arrays = [None, [], [None], [None, 1], [1, None]]
    unique_rows = [(1, *pair, items) for pair in string_pairs for items in arrays]
    df = make_df(
        spark,
        "kept int, `first.text` string, second string, items array<int>",
        unique_rows * 2,
    )
    assert collect_sorted_rows(dedupe.distinct_rows(df, keep=["kept"])) == [(1,)] * len(
        unique_rows
    )
    assert collect_sorted_rows(df.agg(dedupe.count_distinct_rows(df))) == [
        (len(unique_rows),)
    ]


def test_deduplication_by_key_preserves_whole_rows(spark):
    df = make_df(
        spark,
        "key string, seq int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y"), (None, 4, "z")],
    )
    assert collect_sorted_rows(dedupe.dedupe_by_key(df, ["key"], ["seq"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(dedupe.latest_by_key(df, ["key"], "seq")) == [
        (None, 4, "z"),
        ("a", 2, "x"),
    ]


def test_group_counts_and_key_violations(spark):
    df = make_df(
        spark, "run int, key string", [(1, "a"), (1, "a"), (2, "a"), (2, None), (2, "")]
    )
    assert collect_sorted_rows(counting.group_count(df, ["key"], "n")) == [
        ("", 1),
        ("a", 3),
    ]
    assert collect_sorted_rows(
        counting.find_key_violations(df, ["key"], within=["run"])
    ) == [
        (1, "a", "repeated_key", 2),
        (2, None, "null_key", 1),
    ]


def test_row_count_is_correct_after_empty_join(spark):
    row_count = counting.RowCount(spark.range(5))
    row_count.rows.join(spark.range(9).where("id * id < 0").distinct(), "id").collect()
    assert row_count.value == 5


def test_joins_do_not_match_null_keys_and_semi_join_ignores_lookup_duplicates(spark):
    df = make_df(spark, "key string", [("a",), ("b",), ("",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), ("a", 1), (None, 2)])
    assert collect_sorted_rows(joins.semi_join(df, lookup_df, ["key"])) == [("a",)]
    assert collect_sorted_rows(joins.anti_join(df, lookup_df, ["key"])) == [
        (None,),
        ("",),
        ("b",),
    ]
    assert collect_sorted_rows(
        joins.enrich_left_join(df, lookup_df.distinct(), ["key"])
    ) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("b", None),
    ]


@given(KEYED_VALUES, KEYED_VALUES)
def test_upsert_matches_dict_update_and_is_idempotent(spark, existing, updates):
    target_df, increment_df = (
        make_df(spark, "key int, value int", list(data.items()))
        for data in (existing, updates)
    )
    merged_df = merge.upsert(target_df, increment_df, ["key"])
    assert (
        collect_sorted_rows(merged_df)
        == collect_sorted_rows(merge.upsert(merged_df, increment_df, ["key"]))
        == sorted((existing | updates).items())
    )


def test_upsert_newer_ignores_stale_updates(spark):
    schema = "value string, key int, version int"
    target_df = make_df(
        spark, schema, [("stored", 1, None), ("new", 2, 5), ("kept", 3, 1)]
    )
    increment_df = make_df(
        spark, schema, [("first", 1, 1), (None, 1, 2), ("old", 2, 4), ("added", 4, 1)]
    )
    merged_df = merge.upsert_newer(target_df, increment_df, ["key"], "version")
    assert collect_sorted_rows(merged_df, "key", "value") == [
        (1, None),
        (2, "new"),
        (3, "kept"),
        (4, "added"),
    ]


def test_compare_by_key_lists_changed_columns(spark):
    old_df = make_df(
        spark, "key int, a int, b int", [(1, None, 1), (2, None, None), (3, 1, 1)]
    )
    new_df = make_df(
        spark, "key int, a int, b int", [(1, 0, 1), (2, None, None), (4, 1, 1)]
    )
    diff_df = merge.compare_by_key(old_df, new_df, ["key"], ["a", "b"])
    assert collect_sorted_rows(
        diff_df, "key", isnull("old"), isnull("new"), "changed"
    ) == [
        (1, False, False, ["a"]),
        (2, False, False, []),
        (3, False, True, []),
        (4, True, False, []),
    ]

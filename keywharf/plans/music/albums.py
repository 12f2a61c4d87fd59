"""The albums load and data quality checks on its paginated source responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from keywharf.functions.arrays import length_or_zero, pluck_array_field
from keywharf.functions.dates import (
    complete_partial_date,
    parse_date_or_null,
    normalize_partial_date,
)
from keywharf.operators.counting import find_conflicting_keys, group_count
from keywharf.operators.joins import semi_join, lookup_join
from keywharf.operators.nested import concat_batches, explode_keep_empty
from keywharf.operators.ordered import max_preceding, sliced_window
from keywharf.plans.loading import (
    LoadReport,
    OnInvalid,
    deduplicate_increment,
    load_increment,
    null_key_reason,
)
from keywharf.plans.music.search import get_matched_artists, filter_requested_artists
from keywharf.schemas import ALBUM_PAGE_BODY_SCHEMA, ALBUMS
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sources.responses import (
    unusable_reason,
    parse_usable_responses,
    with_parsed_body,
)
from keywharf.workspace import materialize

# Default catalogue filter: full albums that are available in the United States.
ALBUM_GROUPS = ("album",)
MARKET = "US"

LISTING_KEY = ("run_at", "requested_artist_id")


def is_in_catalog(
    item: Column, groups: Sequence[str] = ALBUM_GROUPS, market: str = MARKET
) -> Column:
    """Return whether an item belongs to one of the album ``groups`` and is available in ``market``."""
    return item["album_group"].isin(*groups) & array_contains(item["markets"], market)


def extract_album_items(responses: DataFrame) -> DataFrame:
    """Return one row per item on each usable page, including duplicates."""
    return concat_batches(
        [parse_usable_responses(responses, ALBUM_PAGE_BODY_SCHEMA)],
        "answer.items",
        ["response_id", *LISTING_KEY],
    )


def get_expected_listings(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the album listings each run should load: those of its matched artists, with or without genres."""
    return (
        filter_requested_artists(get_matched_artists(searches), requests)
        .select("run_at", "id")
        .toDF(*LISTING_KEY)
    )


def album_increment(
    pages: DataFrame,
    listings: DataFrame | None = None,
    groups: Sequence[str] = ALBUM_GROUPS,
    market: str = MARKET,
) -> DataFrame:
    """Build an increment with one row per catalogue item and credited artist, optionally limited to ``listings``.

    An item with no credited artists produces a row with a null key.
    """
    items = with_parsed_body(pages, ALBUM_PAGE_BODY_SCHEMA).select(
        "response_id",
        *LISTING_KEY,
        unusable_reason().alias("reason"),
        when(col("answer").isNull(), col("body")).alias("body"),
        explode_outer("answer.items").alias("item"),
    )
    parsed_items = items.where(
        col("reason").isNotNull() | is_in_catalog(col("item"), groups, market)
    ).select(
        *items.columns,
        "item.id",
        "item.name",
        "item.total_tracks",
        parse_date_or_null(complete_partial_date(col("item.release_date"))).alias(
            "release_date"
        ),
        pluck_array_field(col("item.artists"), "id").alias("artist_ids"),
    )
    filtered_items = (
        parsed_items
        if listings is None
        else semi_join(parsed_items, listings, LISTING_KEY)
    )
    reason = coalesce("reason", null_key_reason(ALBUMS)).alias("reason")
    credits = explode_keep_empty(filtered_items, "artist_id", col("artist_ids"))
    return deduplicate_increment(
        credits.select("response_id", "run_at", *ALBUMS.columns, reason, "body")
    )


def load_albums(
    requests: DataFrame,
    searches: DataFrame,
    pages: DataFrame,
    target: KeyedTable,
    on_invalid: OnInvalid = "reject",
    groups: Sequence[str] = ALBUM_GROUPS,
    market: str = MARKET,
) -> LoadReport:
    """Upsert the albums of matched artists. Every credited artist gets a row, including unknown artists."""
    increment = album_increment(
        pages, get_expected_listings(requests, searches), groups, market
    )
    return load_increment(increment, target, on_invalid)


def parse_item_records(responses: DataFrame) -> DataFrame:
    """Parse successful responses into items. Each malformed body yields one ``corrupt`` row with its ``raw_body``."""
    is_corrupt = col("answer").isNull()
    exploded = with_parsed_body(
        responses.where(col("error").isNull()), ALBUM_PAGE_BODY_SCHEMA
    ).select(
        "response_id",
        "requested_artist_id",
        is_corrupt.alias("corrupt"),
        when(is_corrupt, col("body")).alias("raw_body"),
        posexplode_outer("answer.items").alias("position", "item"),
    )
    return exploded.where(col("corrupt") | col("position").isNotNull()).select(
        "response_id",
        "requested_artist_id",
        zeroifnull(col("position") + 1).alias("item_position"),
        "item.id",
        "item.name",
        "item.total_tracks",
        "item.release_date",
        when(~col("corrupt"), pluck_array_field(col("item.artists"), "id")).alias(
            "artist_ids"
        ),
        "corrupt",
        "raw_body",
    )


def write_item_records(responses: DataFrame, output_path: str) -> DataFrame:
    """Write :func:`parse_item_records` in one pass. Malformed bodies go to the ``corrupt=true`` partition."""
    records = parse_item_records(responses)
    records.write.partitionBy("corrupt").parquet(output_path)
    written = responses.sparkSession.read.schema(records.schema).parquet(output_path)
    return written.select(*records.columns).drop("raw_body")


def summarise_release_date_repairs(responses: DataFrame) -> DataFrame:
    """Return each distinct raw release date with its repaired value, outcome and item count."""
    raw_dates = extract_album_items(responses).select(
        col("release_date").alias("raw_date")
    )
    date_length = length(normalize_partial_date(col("raw_date")))
    outcome = (
        when(col("raw_date").isNull(), "missing")
        .when(col("completed_date").isNull(), "bad_shape")
        .when(col("release_date").isNull(), "impossible")
        .when(date_length == len("YYYY"), "year")
        .when(date_length == len("YYYY-MM"), "month")
        .otherwise("day")
    )
    return (
        group_count(raw_dates, ["raw_date"], "item_count", keep_null_keys=True)
        .withColumn("completed_date", complete_partial_date(col("raw_date")))
        .withColumn("release_date", parse_date_or_null(col("completed_date")))
        .select(
            "raw_date",
            "completed_date",
            "release_date",
            outcome.alias("outcome"),
            "item_count",
        )
    )


def find_page_gaps(responses: DataFrame) -> DataFrame:
    """Return each run's partially fetched album listings, with the fetched item count and the offset to resume from."""
    offset = zeroifnull("answer.offset").cast("bigint")
    page_ranges = materialize(
        parse_usable_responses(
            responses.where(col("requested_artist_id").isNotNull()),
            ALBUM_PAGE_BODY_SCHEMA,
        )
        .groupBy(*LISTING_KEY, offset.alias("start"))
        .agg(
            F.max(offset + length_or_zero(col("answer.items"))).alias("end"),
            F.max("answer.total").cast("bigint").alias("total"),
        ),
        "album-pages",
    )
    expected_totals = page_ranges.groupBy(*LISTING_KEY).agg(
        F.max("total").alias("announced")
    )
    with_prev_max_end = sliced_window(
        page_ranges, LISTING_KEY, ["start"], {"reached": max_preceding(col("end"))}
    )

    prev_max_end = greatest("reached", lit(0))
    new_item_count = greatest(
        least("end", "announced") - greatest("start", prev_max_end), lit(0)
    )
    first_gap_offset = F.min(when(col("start") > prev_max_end, prev_max_end))
    return (
        lookup_join(with_prev_max_end, expected_totals, LISTING_KEY)
        .groupBy(*LISTING_KEY, "announced")
        .agg(
            F.sum(new_item_count).alias("landed"),
            coalesce(first_gap_offset, greatest(F.max("end"), lit(0))).alias(
                "resume_offset"
            ),
        )
        .where(col("landed") < col("announced"))
    )


def find_row_conflicts(stored_albums: DataFrame) -> DataFrame:
    """Find albums with conflicting rows. Credits are upserted independently, so a stale credit keeps old values."""
    return find_conflicting_keys(stored_albums.drop("artist_id"), ["id"])

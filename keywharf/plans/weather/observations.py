"""Transform weather responses into rows of the weather history table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from keywharf.functions.arrays import join_labels, pluck_array_field
from keywharf.functions.dates import epoch_to_timestamp
from keywharf.operators.columns import OVERFLOW, TOO_LONG, conform_types, rename_columns
from keywharf.operators.counting import find_conflicting_keys
from keywharf.operators.nested import flatten_structs
from keywharf.plans.loading import (
    find_rejected_rows,
    is_unusable_response,
    null_key_reason,
)
from keywharf.plans.weather.geocoding import REQUESTED_POINT_COLUMNS
from keywharf.schemas import EXACT_WEATHER_BODY_SCHEMA, WEATHER, WEATHER_BODY_SCHEMA
from keywharf.sources.responses import (
    unusable_reason,
    parse_usable_responses,
    with_parsed_body,
)
from keywharf.workspace import ScratchSpace, materialize, write_and_read

LONG_COUNTRY = "long_country"

# Maps flattened response fields to weather table columns.
COLUMN_RENAMES = {
    "name": "city_name",
    "sys_country": "country_code",
    "coord_lon": "lon",
    "coord_lat": "lat",
    "main_temp": "temp",
    "main_feels_like": "temp_feels_like",
    "main_temp_min": "temp_min",
    "main_temp_max": "temp_max",
    "main_humidity": "humidity",
}


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten each usable response body to one column per leaf field, without rounding or validation."""
    return flatten_structs(
        parse_usable_responses(responses, WEATHER_BODY_SCHEMA).select(
            "response_id", "answer.*"
        )
    )


def weather_increment(responses: DataFrame) -> DataFrame:
    """Return one row per response, cast to the weather schema, with a rejection ``reason`` if it is invalid.

    Casting must precede key validation because different coordinates can round to the same key.
    """
    metadata_columns = ("response_id", "run_at", *REQUESTED_POINT_COLUMNS)
    parsed = with_parsed_body(responses, EXACT_WEATHER_BODY_SCHEMA).select(
        *metadata_columns, "body", unusable_reason().alias("unusable"), "answer.*"
    )
    normalized = rename_columns(flatten_structs(parsed), COLUMN_RENAMES).withColumns(
        {
            "epoch_seconds": col("dt"),
            "dt": epoch_to_timestamp(col("dt")),
            "weather_desc": join_labels(pluck_array_field(col("weather"), "main")),
        }
    )
    dt_overflow = col("epoch_seconds").isNotNull() & col("dt").isNull()
    cast_error = when((col("fault") == OVERFLOW) | dt_overflow, OVERFLOW).when(
        col("fault") == TOO_LONG, LONG_COUNTRY
    )
    validated = conform_types(normalized, WEATHER.types).withColumn(
        "reason", coalesce("unusable", cast_error, null_key_reason(WEATHER))
    )
    raw_body = when(col("reason").isNotNull(), col("body")).alias("body")
    return validated.select(*metadata_columns, *WEATHER.columns, "reason", raw_body)


def write_rejected_responses(responses: DataFrame, output_path: str) -> DataFrame:
    """Write the usable responses that fail validation, each with its ``reason`` and raw ``body``.

    Only keys go through the reject check. The bodies are joined back afterwards for the few rejected responses.
    """
    validated = weather_increment(responses.where(col("error").isNull()))
    with ScratchSpace(responses.sparkSession, "weather-keys") as scratch:
        keys = scratch.keep(
            validated.select("response_id", "run_at", *WEATHER.keys, "reason")
        ).rows
        reasons = (
            find_rejected_rows(keys, WEATHER)
            .where(~is_unusable_response())
            .select("response_id", "reason")
        )
        rejected = responses.join(scratch.keep(reasons).rows, "response_id")
        return write_and_read(
            rejected.select("response_id", "run_at", "reason", "body"), output_path
        ).rows


def find_revisions(responses: DataFrame) -> DataFrame:
    """Find observations that the API returned again with different values. A load keeps only one version."""
    valid = (
        weather_increment(responses)
        .where(col("reason").isNull())
        .select(*WEATHER.columns)
    )
    return find_conflicting_keys(materialize(valid, "observations"), WEATHER.keys)

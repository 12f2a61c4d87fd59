"""Strict JSON parsing and lossless JSON serialization."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    to_json,
    transform,
    when,
)

_SENTINEL = f"seal_{secrets.token_hex(12)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse exactly one well-formed JSON value of the DDL type ``schema``, returning null for any other input.

    By itself, ``from_json`` returns partial results for truncated input, ignores content after the first value and
    accepts an object as a single-element array. Wrapping the input in an envelope detects all three in one pass:
    the envelope must contain exactly one value, have no extra keys and parse to the end. Its sentinel key is
    unguessable, so crafted input cannot close the envelope early or open another.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"values":['), text, lit(f'],"{_SENTINEL}":null}}}}')
    )
    envelope = from_json(
        wrapped,
        f"{_SENTINEL} map<string, array<{schema}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        keys_match = map_keys(parsed[_SENTINEL]) == array(lit("values"), lit(_SENTINEL))
        values = parsed[_SENTINEL]["values"]
        return when(
            parsed["unreadable"].isNull() & keys_match & (array_size(values) == 1),
            get(values, 0),
        )

    # Bind the envelope to a lambda variable so it is parsed once instead of once per reference.
    return get(transform(array(envelope), extract_single_value), 0)


def encode_json(record: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields, field order, decimals and microsecond precision."""
    return to_json(record, _LOSSLESS_JSON_OPTIONS)

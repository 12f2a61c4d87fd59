"""Spatial nearest-neighbour and temporal as-of joins, both implemented as equi-joins on grid cells."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, sequence, struct

from keywharf.functions.dates import epoch_micros, floor_divide, to_microseconds
from keywharf.functions.geo import cartesian_km, great_circle_km
from keywharf.operators.joins import lookup_join
from keywharf.operators.ordered import previous_row, sliced_window

_GRID_CELL_COLUMNS = ("_x", "_y", "_z")

# Round distances to the micrometre so that floating-point error does not break ties.
_DISTANCE_DECIMALS = 9


def find_nearest_within_radius(
    origins: DataFrame,
    origin_keys: Sequence[str],
    sites: DataFrame,
    site_keys: Sequence[str],
    radius_km: float,
) -> DataFrame:
    """Return the keys of each origin and its nearest site within ``radius_km``, breaking ties by lowest site keys.

    Both inputs need a ``point`` column. Origins with no site in range are dropped. Space is divided into cubic cells
    twice the radius wide, and each origin is joined only to sites in the eight cells its search radius overlaps.
    """
    cell_width = 2 * radius_km
    axes = dict(zip(_GRID_CELL_COLUMNS, cartesian_km(col("point")), strict=True))
    origin_cells = origins.select(*origin_keys, "point")
    for name, axis in axes.items():
        cells = sequence(
            floor((axis - radius_km) / cell_width),
            floor((axis + radius_km) / cell_width),
        )
        origin_cells = origin_cells.withColumn(name, explode(cells))
    site_cells = sites.select(
        *site_keys,
        col("point").alias("_site"),
        *[floor(axis / cell_width).alias(name) for name, axis in axes.items()],
    )
    distance = F.round(great_circle_km(col("point"), col("_site")), _DISTANCE_DECIMALS)
    return (
        lookup_join(origin_cells, site_cells, _GRID_CELL_COLUMNS)
        .groupBy(*origin_keys)
        .agg(F.min(struct(distance.alias("_km"), *site_keys)).alias("_nearest"))
        .where(col("_nearest._km") <= radius_km)
        .select(*origin_keys, *[f"_nearest.{name}" for name in site_keys])
    )


def as_of_join(
    events: DataFrame,
    event_time: str,
    readings: DataFrame,
    reading_time: str,
    keys: Sequence[str],
    max_age: dt.timedelta,
    bucket_size: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Join each event to its key's latest reading at or before the event time, up to ``max_age`` old.

    Unmatched events are kept with nulls. Readings must be unique by key and time. Each reading is valid until the
    next one or until it exceeds ``max_age``, and is replicated to every time bucket that this interval overlaps.
    This avoids sorting the events, and each is compared only with the readings in its own bucket.
    """
    bucket_micros = to_microseconds(bucket_size)
    timestamped = readings.withColumn("_from", epoch_micros(col(reading_time)))
    bucketed_readings = (
        sliced_window(
            timestamped, keys, [-col("_from")], {"_next": previous_row("_from")}
        )
        .withColumn(
            "_until",
            least(col("_from") + to_microseconds(max_age), col("_next._from") - 1),
        )
        .withColumn(
            "_cell",
            explode(
                sequence(
                    floor_divide(col("_from"), bucket_micros),
                    floor_divide(col("_until"), bucket_micros),
                )
            ),
        )
        .withColumnsRenamed({name: f"_reading_{name}" for name in keys})
    )
    join_conditions = [
        *[col(name) == col(f"_reading_{name}") for name in keys],
        floor_divide(col("_at"), bucket_micros) == col("_cell"),
        col("_at").between(col("_from"), col("_until")),
    ]
    return (
        events.withColumn("_at", epoch_micros(col(event_time)))
        .join(bucketed_readings, join_conditions, "left")
        .select(
            *events.columns, *[name for name in readings.columns if name not in keys]
        )
    )

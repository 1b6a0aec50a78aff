"""Place (location) table operators: first row per id, id lookups, snapshot choice."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import DEFAULT_LOCALE, NAME_COLUMNS

# Place fields carried with the first place row of an id.
PLACE_FIELDS = [
    "ord",
    "continent_code",
    "continent_name",
    "country_iso_code",
    "country_name",
    "subdivision_1_name",
    "city_name",
    "is_in_european_union",
]


def first_places(
    places: DataFrame,
    group_cols: Sequence[str] = ("snapshot_date", "locale_code"),
    fields: Sequence[str] = PLACE_FIELDS,
) -> DataFrame:
    """The lowest-ord row of each place id per group, as ``group_cols, geoname_id, place``.

    Rows with a null id are left out.  ``place`` is one struct, so every
    field comes from the same row.  A partial aggregation: repeated ids
    collapse map-side before the shuffle.
    """
    fields = list(fields)
    if fields[0] != "ord":
        fields = ["ord", *[f for f in fields if f != "ord"]]
    return (
        places.filter(F.col("geoname_id").isNotNull())
        .groupBy(*group_cols, "geoname_id")
        .agg(F.min(F.struct(*[F.col(f) for f in fields])).alias("place"))
    )


def first_place_rows(places: DataFrame) -> DataFrame:
    """First row per snapshot date, locale and id, in the published layout."""
    fp = first_places(places, fields=["ord", *NAME_COLUMNS])
    return fp.select(
        "snapshot_date",
        "locale_code",
        "geoname_id",
        F.col("place.ord").alias("place_ord"),
        *[F.col(f"place.{c}").alias(c) for c in NAME_COLUMNS],
    )


def complete_dates(blocks: DataFrame, places: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Dates with block rows and place rows of the locale: ``snapshot_date``."""
    b = blocks.select("snapshot_date").distinct()
    p = places.filter(F.col("locale_code") == locale).select("snapshot_date").distinct()
    return b.join(p, "snapshot_date", "inner")


def newest_complete_date(blocks: DataFrame, places: DataFrame, locale: str = DEFAULT_LOCALE) -> dt.date | None:
    """The newest complete date, fetched to the driver as one scalar (None if none)."""
    row = complete_dates(blocks, places, locale).agg(F.max("snapshot_date")).first()
    return row[0] if row else None


def newest_complete_snapshot(blocks: DataFrame, places: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """One row for the newest complete date with its block and place row counts."""
    newest = complete_dates(blocks, places, locale).agg(F.max("snapshot_date").alias("snapshot_date"))
    newest = newest.filter(F.col("snapshot_date").isNotNull())
    bc = blocks.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("block_rows"))
    pc = places.filter(F.col("locale_code") == locale).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("place_rows"))
    return F.broadcast(newest).join(bc, "snapshot_date").join(pc, "snapshot_date").select(
        "snapshot_date", "block_rows", "place_rows"
    )

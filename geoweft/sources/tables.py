"""Readers of the landed source tables.

A table root holds one Parquet dataset per table: ``ip_blocks``,
``geo_places``, ``ip_lookups`` and ``release_archives``.  Readers only
declare the scan; filters and projections applied later reach the Parquet
reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = "ip_blocks"
PLACES = "geo_places"
LOOKUPS = "ip_lookups"
ARCHIVES = "release_archives"

DEFAULT_LOCALE = "de"

# Columns of the vendor Blocks-IPv4 file, in the vendor's order.
BLOCK_COLUMNS = [
    "network",
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
    "is_anonymous_proxy",
    "is_satellite_provider",
    "postal_code",
    "latitude",
    "longitude",
    "accuracy_radius",
]
BLOCK_TYPES = {
    "network": "string",
    "geoname_id": "bigint",
    "registered_country_geoname_id": "bigint",
    "represented_country_geoname_id": "bigint",
    "is_anonymous_proxy": "int",
    "is_satellite_provider": "int",
    "postal_code": "string",
    "latitude": "double",
    "longitude": "double",
    "accuracy_radius": "int",
}

# Columns of the vendor Locations-<locale> files, in the vendor's order.
PLACE_COLUMNS = [
    "geoname_id",
    "locale_code",
    "continent_code",
    "continent_name",
    "country_iso_code",
    "country_name",
    "subdivision_1_iso_code",
    "subdivision_1_name",
    "subdivision_2_iso_code",
    "subdivision_2_name",
    "city_name",
    "metro_code",
    "time_zone",
    "is_in_european_union",
]
PLACE_TYPES = {c: "string" for c in PLACE_COLUMNS}
PLACE_TYPES.update({"geoname_id": "bigint", "metro_code": "int", "is_in_european_union": "int"})

# The four names a lookup answers with.
NAME_COLUMNS = ["continent_name", "country_name", "subdivision_1_name", "city_name"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BLOCKS)


def read_places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLACES)


def read_lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOOKUPS)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVES)


def on_date(df: DataFrame, date: dt.date | str | None) -> DataFrame:
    """Rows of one snapshot date (a pushed-down Parquet filter)."""
    if date is None:
        return df
    return df.filter(F.col("snapshot_date") == F.lit(as_date(date)))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))

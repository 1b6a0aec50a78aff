"""Jobs over the place (location) tables: first rows, id lookups, names and aliases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_name, name_key
from ..operators.graph import connected_components
from ..operators.joins import lookup_join
from ..operators.places import first_place_rows, first_places, newest_complete_snapshot as newest_snapshot
from ..session import ship_package
from ..sources.tables import DEFAULT_LOCALE, NAME_COLUMNS, on_date, read_blocks, read_places
from .common import date_or_newest


def first_place_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-ord row of every place id per snapshot date and locale."""
    return first_place_rows(read_places(spark, root))


def places_by_ids(
    spark: SparkSession,
    root: str,
    ids: Iterable[int] | DataFrame | None = None,
    date=None,
    locale: str = DEFAULT_LOCALE,
) -> DataFrame:
    """Place rows of the date and locale whose id is in ``ids``.

    ``ids`` is a small collection or a DataFrame with a ``geoname_id``
    column (a semi-join, for any number of ids).  By default the ids are
    those named by the date's blocks, which is what the lookup asks for.
    """
    d = date_or_newest(spark, root, date, locale)
    rows = on_date(read_places(spark, root), d).filter(F.col("locale_code") == locale)
    if ids is None:
        ids = on_date(read_blocks(spark, root), d).select("geoname_id")
    if isinstance(ids, DataFrame):
        wanted = ids.select("geoname_id").filter(F.col("geoname_id").isNotNull()).distinct()
        picked = rows.join(wanted, "geoname_id", "left_semi")
    else:
        picked = rows.filter(F.col("geoname_id").isin(sorted({int(i) for i in ids})))
    return picked.select("ord", "geoname_id", *NAME_COLUMNS)


def newest_complete_snapshot(spark: SparkSession, root: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """The newest date with both blocks and places of the locale, with row counts."""
    return newest_snapshot(read_blocks(spark, root), read_places(spark, root), locale)


def place_names_all_locales(spark: SparkSession, root: str) -> DataFrame:
    """German and English country and city names of every place side by side, per snapshot."""
    fp = first_places(read_places(spark, root), fields=["ord", "country_name", "city_name"])
    de = fp.filter(F.col("locale_code") == "de").select(
        "snapshot_date", "geoname_id", F.col("place.country_name").alias("country_name_de"), F.col("place.city_name").alias("city_name_de")
    )
    en = fp.filter(F.col("locale_code") == "en").select(
        "snapshot_date", "geoname_id", F.col("place.country_name").alias("country_name_en"), F.col("place.city_name").alias("city_name_en")
    )
    both = de.join(en, ["snapshot_date", "geoname_id"], "full")
    return both.select("snapshot_date", "geoname_id", "country_name_de", "country_name_en", "city_name_de", "city_name_en")


def normalized_place_names(spark: SparkSession, root: str) -> DataFrame:
    """The four names of every place row in NFC, trimmed and single-spaced, blanks as null."""
    ship_package(spark)
    p = read_places(spark, root).select("ord", *NAME_COLUMNS)
    cleaned = p.select("ord", *[F.col(c).alias(f"_raw_{c}") for c in NAME_COLUMNS], *[clean_name(F.col(c)).alias(c) for c in NAME_COLUMNS])
    changed = F.lit(False)
    for c in NAME_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_raw_{c}"))
    return cleaned.select("ord", *NAME_COLUMNS, changed.alias("changed"))


def _keyed_names(places: DataFrame) -> DataFrame:
    ship_package(places.sparkSession)
    p = places.filter(F.col("geoname_id").isNotNull() & F.col("city_name").isNotNull())
    return p.withColumn("name_key", name_key(F.col("city_name"))).filter(F.col("name_key").isNotNull())


def near_duplicate_places(spark: SparkSession, root: str, date=None, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Different place ids of one country whose city names match once case, accents and spacing are ignored."""
    d = date_or_newest(spark, root, date, locale)
    p = _keyed_names(on_date(read_places(spark, root), d).filter(F.col("locale_code") == locale))
    ids = p.select("country_iso_code", "name_key", "geoname_id").distinct()
    groups = ids.groupBy("country_iso_code", "name_key").agg(F.sort_array(F.collect_list("geoname_id")).alias("ids"))
    return groups.withColumn("places", F.size("ids").cast("int")).filter(F.col("places") >= 2)


def place_alias_components(spark: SparkSession, root: str) -> DataFrame:
    """Alias clusters: place ids linked by a shared normalized city name within a country.

    Each (date, locale, country, name key) group links its ids to the
    group's smallest id, and the clusters are the connected components of
    these links, found by iterative min-label propagation.
    """
    p = _keyed_names(read_places(spark, root))
    members = p.select(
        F.concat_ws("\u0001", F.col("snapshot_date").cast("string"), "locale_code", F.coalesce("country_iso_code", F.lit("\u0002")), "name_key").alias("group"),
        "geoname_id",
    ).distinct()
    comp = connected_components(members, "group", "geoname_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component_id").filter(F.col("size") >= 2).select("geoname_id", "component_id", "size")


def attach_places(spark: SparkSession, root: str, date=None, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Every block row of the date with the first place row of its id (nulls when none)."""
    d = date_or_newest(spark, root, date, locale)
    b = on_date(read_blocks(spark, root), d).select(F.col("ord").alias("block_ord"), "geoname_id")
    fp = first_places(
        on_date(read_places(spark, root), d).filter(F.col("locale_code") == locale),
        group_cols=[],
        fields=["ord", *NAME_COLUMNS],
    )
    joined = lookup_join(b, fp, ["geoname_id"], "left")
    return joined.select(
        "block_ord",
        "geoname_id",
        F.col("place.ord").alias("place_ord"),
        *[F.col(f"place.{c}").alias(c) for c in NAME_COLUMNS],
    )

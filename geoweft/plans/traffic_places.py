"""Where traffic comes from: use of blocks abroad and publishable counts by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import has_geoname
from ..functions.timeparts import utc_day
from ..operators.joins import lookup_join
from ..operators.lookup import FOUND
from ..operators.places import first_places
from ..operators.ranges import materialize
from ..session import work_folder
from ..sources.tables import DEFAULT_LOCALE, NAME_COLUMNS, on_date, read_blocks, read_places
from .common import date_or_newest
from .geolocation import geolocated


def lookups_abroad_of_registrant(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Traffic of blocks that are used in another country than the one they are registered in."""
    d = date_or_newest(spark, root, date)
    places = on_date(read_places(spark, root), d).filter(F.col("locale_code") == DEFAULT_LOCALE)
    countries = first_places(places, group_cols=[], fields=["ord", "country_iso_code"]).select(
        F.col("geoname_id").alias("registered_country_geoname_id"), F.col("place.country_iso_code").alias("registered_country")
    )
    registered = on_date(read_blocks(spark, root), d).filter(has_geoname("registered_country_geoname_id"))
    registered = registered.select(F.col("ord").alias("block_ord"), "registered_country_geoname_id", "is_anonymous_proxy")
    registered = lookup_join(registered, countries, ["registered_country_geoname_id"], "inner").drop("registered_country_geoname_id")
    found = geolocated(spark, root, d).filter(F.col("status") == FOUND)
    found = materialize(found.select("request_id", "address", "block_ord", F.col("place_country_iso_code").alias("located_country")))
    # A comparison with a null country is null, so those lookups drop out.
    abroad = lookup_join(found, registered, ["block_ord"], "inner").filter(F.col("located_country") != F.col("registered_country"))
    return abroad.groupBy("located_country", "registered_country").agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("address").alias("addresses"),
        F.countDistinct(F.when(F.col("is_anonymous_proxy") == 1, F.col("request_id"))).alias("proxy_requests"),
    )


# Levels of detail with the number of names they keep.
LEVELS = {"city": 4, "subdivision": 3, "country": 2, "continent": 1}
# Marks a stored day of which nothing may be published.
WITHHELD = "withheld"
PRIVATE_SCHEMA = (
    "level string, continent_name string, country_name string, subdivision_1_name string, city_name string, "
    "requests bigint, addresses bigint, day date"
)


def publishing_levels(groups: DataFrame, least: int) -> DataFrame:
    """Add the finest ``level`` at which a group may be published, null if there is none.

    ``groups`` has ``day``, the four names and the number of ``addresses``.
    An address has one place on a day, so counts of merged groups add up.  A
    window holds one continent's places of a day, never lookups.
    """
    groups = groups.withColumn("level", F.lit(None).cast("string"))
    for level, names in LEVELS.items():
        waiting = F.col("level").isNull()
        merged = F.sum(F.when(waiting, F.col("addresses"))).over(Window.partitionBy("day", *NAME_COLUMNS[:names]))
        groups = groups.withColumn("level", F.when(waiting & (merged >= least), F.lit(level)).otherwise(F.col("level")))
    return groups


def private_traffic(found: DataFrame, least: int) -> DataFrame:
    """Daily requests and addresses by place, with no row standing for fewer than ``least`` addresses.

    ``found`` has ``day``, the four names, ``request_id`` and ``address``.  A
    day of which nothing may be published gets one row of level 'withheld'.
    """
    place = F.struct("day", *NAME_COLUMNS).alias("_place")
    groups = found.groupBy("day", *NAME_COLUMNS).agg(F.countDistinct("address").alias("addresses"))
    levels = publishing_levels(groups, least).select(place, F.coalesce("level", F.lit(WITHHELD)).alias("level"))
    rows = lookup_join(found.select(place, "request_id", "address"), levels, ["_place"], "inner")
    kept = F.coalesce(*[F.when(F.col("level") == level, names) for level, names in LEVELS.items()], F.lit(0))
    names = [F.when(kept > i, F.col(f"_place.{c}")).alias(c) for i, c in enumerate(NAME_COLUMNS)]
    counts = rows.select("_place.day", "level", *names, "request_id", "address").groupBy("day", "level", *NAME_COLUMNS)
    counts = counts.agg(F.countDistinct("request_id").alias("requests"), F.countDistinct("address").alias("addresses"))
    public = F.col("level") != WITHHELD
    return counts.select(
        "day", "level", *NAME_COLUMNS, *[F.when(public, F.col(c)).alias(c) for c in ("requests", "addresses")]
    )


def publish_private_traffic(spark: SparkSession, root: str, target: str | None = None, date=None, least: int = 5) -> DataFrame:
    """Write daily traffic by place without addresses and return the published table.

    Places with fewer than ``least`` addresses on a day merge into larger
    areas.  Only the days of the lookups are replaced.  A day keeps a row of
    level 'withheld', without counts, for what may not be published, so that
    a rerun also takes back rows published earlier.
    """
    target = target or work_folder(spark, "private_traffic")
    found = geolocated(spark, root, date).filter(F.col("status") == FOUND).withColumn("day", utc_day("event_time"))
    table = private_traffic(materialize(found.select("day", *NAME_COLUMNS, "request_id", "address")), least)
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)
    stored = spark.read.schema(PRIVATE_SCHEMA).parquet(target).filter(F.col("level") != WITHHELD)
    return stored.select("day", "level", *NAME_COLUMNS, "requests", "addresses")

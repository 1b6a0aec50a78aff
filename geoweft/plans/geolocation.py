"""Geolocation jobs over the landed tables: the flagship lookup and its reports.

Each job takes the session and the folder holding the tables.  The snapshot
date defaults to the newest date that has block rows and place rows of the
locale, so that a lookup never mixes days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import add_address_column, long_to_ipv4
from ..functions.timeparts import utc_day, utc_hour
from ..operators.joins import BROADCAST_ROWS, HOT_KEY_ROWS
from ..operators.lookup import FOUND, NO_BLOCK, answer_index, geolocate, index_pieces, materialize
from ..operators.places import first_places, newest_complete_date
from ..operators.store import file_signature, reuse
from ..session import work_folder
from ..sources.tables import BLOCKS, DEFAULT_LOCALE, NAME_COLUMNS, PLACES, as_date, on_date, read_blocks, read_lookups, read_places, table_path


@dataclass
class Tuning:
    """Join limits: broadcast sides up to ``broadcast_rows``; split keys above ``hot_key_rows``."""

    broadcast_rows: int = BROADCAST_ROWS
    hot_key_rows: int = HOT_KEY_ROWS


DEFAULT_TUNING = Tuning()


def resolve_date(blocks: DataFrame, places: DataFrame, date, locale: str = DEFAULT_LOCALE) -> dt.date | None:
    if date is not None:
        return as_date(date)
    return newest_complete_date(blocks, places, locale)


def snapshot_pieces(
    blocks: DataFrame,
    places: DataFrame,
    date: dt.date | None,
    locale: str = DEFAULT_LOCALE,
    tuning: Tuning = DEFAULT_TUNING,
) -> DataFrame:
    """Stored /24 pieces of the answer index of one date and locale."""
    b = on_date(blocks, date) if date is not None else blocks.filter(F.lit(False))
    p = on_date(places, date) if date is not None else places.filter(F.lit(False))
    fp = first_places(p.filter(F.col("locale_code") == locale), group_cols=["snapshot_date"])
    idx = answer_index(b, fp, ["snapshot_date"], broadcast_rows=tuning.broadcast_rows, hot_key_rows=tuning.hot_key_rows)
    return materialize(index_pieces(idx, ["snapshot_date"]).drop("snapshot_date"))


def stored_pieces(spark: SparkSession, root: str, date, locale: str = DEFAULT_LOCALE, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """The answer-index pieces of a date, built once per session and input."""
    key = ("pieces", file_signature(table_path(root, BLOCKS)), file_signature(table_path(root, PLACES)), date, locale, tuning.broadcast_rows, tuning.hot_key_rows)
    return reuse(spark, key, lambda: snapshot_pieces(read_blocks(spark, root), read_places(spark, root), date, locale, tuning))


def geolocated(
    spark: SparkSession,
    root: str,
    date=None,
    locale: str = DEFAULT_LOCALE,
    tuning: Tuning = DEFAULT_TUNING,
    lookups: DataFrame | None = None,
) -> DataFrame:
    """Every lookup row with its parsed ``address`` and answer columns."""
    blocks, places = read_blocks(spark, root), read_places(spark, root)
    d = resolve_date(blocks, places, date, locale)
    pieces = stored_pieces(spark, root, d, locale, tuning)
    probes = add_address_column(lookups if lookups is not None else read_lookups(spark, root))
    return geolocate(probes, pieces, broadcast_rows=tuning.broadcast_rows, hot_key_rows=tuning.hot_key_rows)


ANSWER_COLUMNS = ["request_id", "ip", "block_ord", "status", *NAME_COLUMNS]


def geolocate_lookups(spark: SparkSession, root: str, date=None, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """Every lookup request with continent, country, subdivision and city, and a status."""
    return geolocated(spark, root, date, tuning=tuning).select(*ANSWER_COLUMNS)


def geolocate_with_block(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Every lookup with the winning block's network, place id, coordinates and radius."""
    g = geolocated(spark, root, date)
    return g.select(
        "request_id",
        "status",
        "block_ord",
        F.col("block_network").alias("network"),
        F.col("block_geoname_id").alias("geoname_id"),
        F.col("block_latitude").alias("latitude"),
        F.col("block_longitude").alias("longitude"),
        F.col("block_accuracy_radius").alias("accuracy_radius"),
        "city_name",
    )


def geolocate_locale(spark: SparkSession, root: str, locale: str = "en", date=None) -> DataFrame:
    """Every lookup answered with names of ``locale``; no fallback to another locale."""
    g = geolocated(spark, root, date, locale=locale)
    return g.select("request_id", "status", *NAME_COLUMNS)


def match_first_block(spark: SparkSession, root: str, date=None) -> DataFrame:
    """For every lookup, the first block (lowest ord) whose range holds its address."""
    g = geolocated(spark, root, date)
    return g.select("request_id", "ip", "address", "block_ord", F.col("block_geoname_id").alias("geoname_id"))


def lookups_by_status(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Lookup rows and distinct requests per answer status."""
    g = geolocated(spark, root, date)
    return g.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("request_id").alias("requests")
    )


def _found(spark: SparkSession, root: str, date=None) -> DataFrame:
    return geolocated(spark, root, date).filter(F.col("status") == FOUND)


def lookups_per_country_day(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Daily distinct requests and distinct addresses per country (found lookups)."""
    f = _found(spark, root, date).withColumn("day", utc_day("event_time"))
    return f.groupBy("day", "country_name").agg(
        F.countDistinct("request_id").alias("requests"), F.countDistinct("address").alias("addresses")
    )


def top_cities_by_lookups(spark: SparkSession, root: str, date=None, top: int = 10) -> DataFrame:
    """The busiest cities of each day by distinct requests; ties at the limit kept."""
    f = _found(spark, root, date).filter(F.col("city_name").isNotNull()).withColumn("day", utc_day("event_time"))
    per_city = f.groupBy("day", "country_name", "city_name").agg(F.countDistinct("request_id").alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc())
    ranked = per_city.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("day", "rank", "country_name", "city_name", "requests")


def distinct_addresses_per_country(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Exact number of distinct addresses per country over the whole period."""
    f = _found(spark, root, date)
    return f.groupBy("country_name").agg(F.countDistinct("address").alias("addresses"))


def lookups_geo_grid(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Distinct requests per one-degree cell of the winning block's coordinates."""
    g = geolocated(spark, root, date)
    g = g.filter(F.col("block_ord").isNotNull() & F.col("block_latitude").isNotNull() & F.col("block_longitude").isNotNull())
    return (
        g.withColumn("lat_cell", F.floor("block_latitude").cast("int"))
        .withColumn("lon_cell", F.floor("block_longitude").cast("int"))
        .groupBy("lat_cell", "lon_cell")
        .agg(F.countDistinct("request_id").alias("requests"))
    )


def channel_continent_breakdown(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Found requests per channel and continent, with the continent's share of the channel."""
    continents = F.collect_set(F.struct("continent_name")).alias("continents")
    requests = _found(spark, root, date).groupBy("channel", "request_id").agg(continents)
    # Each request counts once per continent, and once for the channel, which stands as null.
    counted = requests.select("channel", "request_id", F.explode(F.array_append("continents", F.lit(None))).alias("continent"))
    counts = counted.groupBy("channel", "continent").agg(F.count("request_id").alias("requests"))
    total = F.max(F.when(F.col("continent").isNull(), F.col("requests"))).over(Window.partitionBy("channel"))
    counts = counts.withColumn("total", total).filter(F.col("continent").isNotNull())
    return counts.select("channel", "continent.continent_name", "requests", (F.col("requests") / F.col("total")).alias("share"))


def hourly_status_counts(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Distinct requests per UTC hour of event time and status."""
    g = geolocated(spark, root, date).withColumn("hour", utc_hour("event_time"))
    return g.groupBy("hour", "status").agg(F.countDistinct("request_id").alias("requests"))


def eu_lookup_share_daily(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Daily found requests, those from EU places, and their share."""
    f = _found(spark, root, date).withColumn("day", utc_day("event_time"))
    eu_req = F.when(F.col("place_is_in_european_union") == 1, F.col("request_id"))
    agg = f.groupBy("day").agg(F.countDistinct("request_id").alias("found"), F.countDistinct(eu_req).alias("eu"))
    return agg.withColumn("eu_share", F.col("eu") / F.col("found"))


def lookups_per_block(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Rows, distinct requests and distinct addresses won by each block."""
    g = geolocated(spark, root, date).filter(F.col("block_ord").isNotNull())
    return g.groupBy("block_ord").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("address").alias("addresses"),
    )


def miss_prefixes(spark: SparkSession, root: str, date=None) -> DataFrame:
    """/24 networks ranked by lookups that found no block there."""
    g = geolocated(spark, root, date).filter(F.col("status") == NO_BLOCK)
    g = g.withColumn("_p24", F.col("address") - F.pmod(F.col("address"), F.lit(256)))
    agg = g.groupBy("_p24").agg(F.count(F.lit(1)).alias("lookups"), F.countDistinct("address").alias("addresses"))
    return agg.select(F.concat(long_to_ipv4("_p24"), F.lit("/24")).alias("prefix"), "lookups", "addresses")


def answer_json(df: DataFrame) -> F.Column:
    """The four names as the JSON object the lookup service answers with; nulls are kept as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in NAME_COLUMNS]), {"ignoreNullFields": "false"})


def answer_json_export(spark: SparkSession, root: str, target: str | None = None, date=None) -> DataFrame:
    """Write each lookup's answer as JSON lines under ``target`` and return what was written."""
    target = target or work_folder(spark, "answers_json")
    g = geolocated(spark, root, date)
    out = g.select("request_id", answer_json(g).alias("answer"))
    out.write.mode("overwrite").json(target)
    return spark.read.schema("request_id bigint, answer string").json(target)

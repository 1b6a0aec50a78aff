"""Parsing jobs: addresses and networks as numbers, input error reports, folder names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import ADDRESS_PATTERN, add_address_column, has_geoname
from ..functions.timeparts import snapshot_parts
from ..operators.ranges import parse_blocks
from ..sources.tables import read_blocks, read_lookups, read_places


def parse_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct submitted address text with its number, or null when invalid."""
    texts = read_lookups(spark, root).select("ip").distinct()
    return add_address_column(texts).withColumn("valid", F.col("address").isNotNull())


def parse_networks(spark: SparkSession, root: str) -> DataFrame:
    """Every block row's network as an inclusive range and prefix length (nulls if malformed)."""
    b = parse_blocks(read_blocks(spark, root).select("ord", "network"))
    return b.select("ord", "network", "prefix_len", "range_lo", "range_hi", "host_bits_set")


def usable_place_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every block row with whether its place id can be looked up (not null, not 0)."""
    b = read_blocks(spark, root)
    return b.select("ord", "geoname_id", has_geoname("geoname_id").alias("usable"))


def address_error_kind(ip: str = "ip") -> F.Column:
    """Kind of mistake of an invalid address text, null for a valid one."""
    c = F.col(ip)
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(ADDRESS_PATTERN), F.lit(None).cast("string"))
        .when(trimmed == "", F.lit("blank"))
        .when(trimmed.rlike(ADDRESS_PATTERN), F.lit("padded"))
        .when(c.contains("/"), F.lit("with_prefix"))
        .when(c.contains(":"), F.lit("ipv6"))
        .otherwise(F.lit("other"))
    )


def invalid_address_forms(spark: SparkSession, root: str) -> DataFrame:
    """Invalid address texts counted by kind of mistake: rows and distinct texts."""
    lk = read_lookups(spark, root).select("ip").withColumn("kind", address_error_kind("ip"))
    bad = lk.filter(F.col("kind").isNotNull())
    return bad.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct("ip") + F.max(F.col("ip").isNull().cast("int"))).cast("bigint").alias("texts"),
    )


def snapshot_paths(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded date parts and raw folder of every snapshot date of both datasets."""
    dates = (
        read_blocks(spark, root).select(F.lit("ipv4").alias("dataset"), "snapshot_date").distinct()
        .unionByName(read_places(spark, root).select(F.lit("data").alias("dataset"), "snapshot_date").distinct())
    )
    parts = dates.withColumn("_p", snapshot_parts("snapshot_date"))
    return parts.select(
        "dataset",
        "snapshot_date",
        F.col("_p.year").alias("year"),
        F.col("_p.month").alias("month"),
        F.col("_p.day").alias("day"),
        F.concat_ws("/", "dataset", "_p.year", "_p.month", "_p.day").alias("path"),
    )

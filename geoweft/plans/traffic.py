"""Jobs over the lookup stream as data: deduplication, lateness, hot and new addresses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import add_address_column, add_cidr_columns, address_in_ranges, long_to_ipv4
from ..functions.timeparts import seconds_between, utc_day
from ..sources.tables import read_lookups

LOOKUP_COLUMNS = ["request_id", "event_time", "ingest_time", "ip", "channel", "user_agent"]

# Address ranges reserved for private networks.
PRIVATE_NETWORKS = ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]


def first_deliveries(lookups: DataFrame) -> DataFrame:
    """One row per request_id: the earliest delivery, ties broken by the other columns (nulls first).

    ``min`` over one struct picks a whole row as a partial aggregation, so a
    request delivered very many times still reaches the shuffle as one row
    per map task.
    """
    order = F.struct("ingest_time", "event_time", "ip", "channel", "user_agent")
    first = lookups.groupBy("request_id").agg(F.min(order).alias("_first"))
    return first.select("request_id", "_first.event_time", "_first.ingest_time", "_first.ip", "_first.channel", "_first.user_agent")


def dedupe_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Lookup records without repeated deliveries, keeping each request's first arrival."""
    return first_deliveries(read_lookups(spark, root))


def late_lookups(spark: SparkSession, root: str, allowed_seconds: float = 3600.0) -> DataFrame:
    """Lookup rows that arrived more than ``allowed_seconds`` after they were made."""
    lk = read_lookups(spark, root)
    delay = seconds_between("event_time", "ingest_time")
    out = lk.select("request_id", "event_time", "ingest_time", delay.alias("delay_seconds"))
    return out.filter(F.col("delay_seconds") > allowed_seconds)


def valid_addresses(lookups: DataFrame) -> DataFrame:
    return add_address_column(lookups).filter(F.col("address").isNotNull())


def address_counts(lookups: DataFrame) -> DataFrame:
    """Rows per valid address (partial aggregation) and the total of valid rows."""
    return valid_addresses(lookups.select("ip")).groupBy("address").agg(F.count(F.lit(1)).alias("lookups"))


def hot_addresses(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Addresses with at least ``share`` of all valid lookup rows, with exact counts."""
    counts = address_counts(read_lookups(spark, root))
    total = counts.agg(F.sum("lookups")).first()[0] or 0
    hot = counts.filter(F.col("lookups") >= F.lit(share) * F.lit(total))
    return hot.select(
        "address", long_to_ipv4("address").alias("ip"), "lookups", (F.col("lookups") / F.lit(max(total, 1))).alias("share")
    )


def new_addresses_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct valid addresses, and how many were seen for the first time."""
    v = valid_addresses(read_lookups(spark, root).select("ip", "event_time")).withColumn("day", utc_day("event_time"))
    per_day = v.select("day", "address").distinct()
    first = v.groupBy("address").agg(F.min("day").alias("day"))
    seen = per_day.groupBy("day").agg(F.count(F.lit(1)).alias("addresses"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_addresses"))
    return seen.join(new, "day", "left").select("day", "addresses", F.coalesce("new_addresses", F.lit(0)).cast("bigint").alias("new_addresses"))


def lookups_in_networks(spark: SparkSession, root: str, networks: Iterable[str | None] = PRIVATE_NETWORKS) -> DataFrame:
    """Every lookup row, marked by whether its address lies in any of ``networks``.

    Malformed networks contain nothing.  For a network per row, see
    ``geoweft.functions.address.ip_in_cidr``.
    """
    listed = add_cidr_columns(spark.createDataFrame([(n,) for n in networks], "network string"))
    ranges = [tuple(r) for r in listed.filter(F.col("range_lo").isNotNull()).select("range_lo", "prefix_len").collect()]
    lookups = add_address_column(read_lookups(spark, root).select("request_id", "ip"))
    return lookups.select("request_id", "ip", address_in_ranges("address", ranges).alias("inside"))

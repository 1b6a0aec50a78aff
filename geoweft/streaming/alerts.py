"""Alerts on coverage incidents: country-hours with unusually many lookups that no block covers.

A micro-batch writes its answers per country and hour to a folder of its own.
Counts add up whatever the order of records, so late ones correct their hour
and every alert that depends on it, and the final alerts equal those of a
batch over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import has_geoname
from ..functions.timeparts import utc_hour
from ..operators.joins import lookup_join
from ..operators.lookup import FOUND, NO_BLOCK
from ..operators.places import first_places
from ..operators.ranges import materialize
from ..plans.address_space import block_neighbors, nearest_blocks
from ..plans.common import date_or_newest
from ..plans.geolocation import geolocated
from ..sources.tables import DEFAULT_LOCALE, on_date, read_places

COUNTS_SCHEMA = "hour timestamp, country_name string, answers bigint, no_block bigint"
# A share must exceed the median by more than rounding.
TOLERANCE = 1e-9


def coverage_counts(spark: SparkSession, root: str, lookups: DataFrame) -> DataFrame:
    """Answers, and those without a block, per UTC hour and country of the (nearest) block; invalid addresses don't count."""
    date = date_or_newest(spark, root)
    answered = geolocated(spark, root, date, lookups=lookups).filter(F.col("address").isNotNull())
    answered = answered.select("address", utc_hour("event_time").alias("hour"), "status", "country_name")
    # Few rows remain per address, hour and country, however often an address is asked for.
    answered = answered.groupBy("address", "hour", "status", F.when(F.col("status") == FOUND, F.col("country_name")).alias("country_name"))
    answered = materialize(answered.agg(F.count(F.lit(1)).alias("answers")))
    missed = answered.filter(F.col("status") == NO_BLOCK).select("address", "hour", "answers")
    places = on_date(read_places(spark, root), date).filter((F.col("locale_code") == DEFAULT_LOCALE) & has_geoname("geoname_id"))
    places = first_places(places, [], ["ord", "country_name"]).select("geoname_id", F.col("place.country_name").alias("country_name"))
    near = nearest_blocks(block_neighbors(spark, root, date, missed.select("address").distinct()))
    near = lookup_join(near.select("address", "geoname_id"), places, ["geoname_id"], "left").select("address", "country_name")
    missed = lookup_join(missed, near, ["address"], "left").select("hour", "country_name", "answers", F.col("answers").alias("no_block"))
    covered = answered.filter(F.col("status") != NO_BLOCK).select("hour", "country_name", "answers", F.lit(0).cast("bigint").alias("no_block"))
    return total(covered.unionByName(missed))


def total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "country_name").agg(F.sum("answers").alias("answers"), F.sum("no_block").alias("no_block"))


def all_counts(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The counts of all batches, or of those before a batch id, added up."""
    stored = spark.read.schema(f"{COUNTS_SCHEMA}, batch_id bigint").parquet(sink)
    return total(stored if before is None else stored.filter(F.col("batch_id") < before))


def alerts(counts: DataFrame, hours: int) -> DataFrame:
    """Country-hours whose share without a block exceeds the median share of the ``hours`` before.

    A window holds the hours of one country, one row each.
    """
    shares = counts.withColumn("share", F.col("no_block") / F.col("answers"))
    number = F.floor(F.unix_timestamp("hour") / 3600)
    before = Window.partitionBy("country_name").orderBy(number).rangeBetween(-hours, -1)
    shares = shares.withColumn("median_share", F.percentile("share", F.lit(0.5)).over(before))
    raised = shares.filter(F.col("share") > F.col("median_share") + TOLERANCE)
    return raised.select("hour", "country_name", "answers", "no_block", "share", "median_share")


def alert_batches(root: str, sink: str, changes: str, hours: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch's counts and writes which alerts it changes.

    ``changes`` gets, per batch, each alert that is 'raised' or 'corrected',
    with its new values, or 'withdrawn', with its old ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        coverage_counts(spark, root, batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        alert = F.struct("answers", "no_block", "share", "median_share")
        key = F.struct("hour", "country_name").alias("key")
        old = alerts(all_counts(spark, sink, batch_id), hours).select(key, alert.alias("old"))
        new = alerts(all_counts(spark, sink, batch_id + 1), hours).select(key, alert.alias("new"))
        change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
        changed = old.join(new, "key", "full").filter(~F.col("old").eqNullSafe(F.col("new")))
        changed = changed.select("key.*", change.alias("change"), F.coalesce("new", "old").alias("alert")).select("hour", "country_name", "change", "alert.*")
        changed.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    return write

"""Column types of the raw release files, and how they change from one release to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranges import materialize
from ..sources import archives as A
from ..sources.tables import read_archives
from .ingest import PLACES_SUFFIX, dataset_of

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def column_types(archives: DataFrame) -> DataFrame:
    """``dataset, release_date, column_name, inferred_type, filled`` of all blocks and German places members.

    The type is the narrowest of bigint, double and string that holds all
    non-null values.  All members are read in one pass, whatever their
    headers: values are summed up by their place in the member, which the
    header then names.
    """
    records = A.headed_records(archives, (A.BLOCKS_SUFFIX, PLACES_SUFFIX))
    cells = records.select("archive_id", "member", "record_no", F.posexplode("fields").alias("place", "text"))
    value = F.when(F.col("record_no") > 0, F.col("text"))
    whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
    columns = cells.groupBy("archive_id", "member", "place").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("text"))).alias("column_name"),
        F.min(F.when(value.isNotNull(), whole)).alias("whole"),
        F.min(value.rlike(DECIMAL_NUMBER)).alias("decimal"),
        F.count(value).alias("filled"),
    )
    # Of columns with the same name in a member, the first counts.
    first = F.min(F.struct("place", "whole", "decimal", "filled")).alias("c")
    columns = columns.filter(F.col("column_name").isNotNull()).groupBy("archive_id", "member", "column_name").agg(first)
    columns = columns.join(archives.select("archive_id", "release_date"), "archive_id")
    fits = lambda kind: F.coalesce(F.min(f"c.{kind}"), F.lit(False))
    return columns.groupBy(dataset_of("member").alias("dataset"), "release_date", "column_name").agg(
        F.when(fits("whole"), "bigint").when(fits("decimal"), "double").otherwise("string").alias("inferred_type"),
        F.sum("c.filled").alias("filled"),
    )


def raw_column_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type of every raw column per release date beside its type on the dataset's previous date."""
    types = materialize(column_types(read_archives(spark, root)))
    order = Window.partitionBy("dataset").orderBy("release_date")
    # One row per release date of a dataset.
    dates = types.select("dataset", "release_date").distinct().withColumn("next_date", F.lead("release_date").over(order))
    previous = types.join(dates.filter(F.col("next_date").isNotNull()), ["dataset", "release_date"]).select(
        "dataset", F.col("next_date").alias("release_date"), "column_name", F.col("inferred_type").alias("previous_type")
    )
    both = types.join(previous, ["dataset", "release_date", "column_name"], "full")
    return both.select(
        "release_date", "dataset", "column_name", "inferred_type", "previous_type", F.coalesce("filled", F.lit(0)).alias("filled")
    )

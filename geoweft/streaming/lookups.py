"""Streaming and incremental jobs over lookup records.

Every streaming job handles its micro-batches as ordinary tables, so they get
the same protection from frequent addresses as batch jobs, and writes what a
batch adds to a folder named by the batch id.  A batch replayed after a
failure replaces its own folder, so nothing is lost or repeated, and results
are read from all folders together.

* ``geolocate_stream`` answers records with the index of the newest complete
  snapshot, looked up again per batch.
* ``dedupe_batches`` passes each request on once, at its first delivery.
* ``status_batches`` publishes the complete totals per answer status after each batch.
* ``window_stream`` lets each found request pass once per hour and country, with
  state that Spark keeps and expires; ``window_batches`` publishes the updated counts.
* ``incremental_geolocate`` is the scheduled batch variant: a run takes the
  records ingested after the stored high-water mark up to a cut-off, writes
  them to a run folder and then a marker; a repeated or failed run replaces
  its own folder, so every record lands exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.address import add_address_column
from ..functions.timeparts import utc_hour
from ..operators.lookup import FOUND, geolocate
from ..operators.places import newest_complete_date
from ..operators.ranges import materialize
from ..plans.geolocation import ANSWER_COLUMNS, snapshot_pieces, stored_pieces
from ..sources.tables import DEFAULT_LOCALE, LOOKUPS, read_blocks, read_places, table_path

# Ids may be forgotten, and records ignored, this long after they were new.
LATENESS = "INTERVAL 4 DAYS"


def lookup_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The lookup table read as a file stream (new files are new records).

    A batch takes all files that have arrived unless ``files_per_batch`` is given.
    """
    path = table_path(root, LOOKUPS)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The source wants a folder or a pattern; this pattern matches exactly the table, be it a file or a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def earlier_batches(spark: SparkSession, sink: str, batch_id: int, schema: str) -> DataFrame:
    """What the batches before ``batch_id`` wrote; it is an error if the one right before is missing."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    spark.read.parquet(f"{sink}/batch_id={batch_id - 1}")
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(sink).filter(F.col("batch_id") < batch_id).drop("batch_id")


def batch_before(spark: SparkSession, sink: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch right before ``batch_id`` wrote."""
    return spark.read.schema(schema).parquet(f"{sink}/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], schema)


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process all records that have arrived and not been processed yet; returns the finished query."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class SnapshotIndex:
    """Answer-index pieces of the newest complete snapshot, rebuilt only when the date changes."""

    def __init__(self, spark: SparkSession, tables_root: str, locale: str = DEFAULT_LOCALE):
        self.spark, self.root, self.locale = spark, tables_root, locale
        self.date: dt.date | None = None
        self.pieces: DataFrame | None = None

    def current(self) -> DataFrame:
        blocks, places = read_blocks(self.spark, self.root), read_places(self.spark, self.root)
        newest = newest_complete_date(blocks, places, self.locale)
        if self.pieces is None or newest != self.date:
            self.pieces = snapshot_pieces(blocks, places, newest, self.locale)
            self.date = newest
        return self.pieces


def answer_batches(index: SnapshotIndex, sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that geolocates a batch and writes it under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = geolocate(add_address_column(batch), index.current()).select(*ANSWER_COLUMNS)
        answers.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def geolocate_stream(
    spark: SparkSession, stream: DataFrame, tables_root: str, sink: str, checkpoint: str, available_now: bool = True
):
    """Start the continuous lookup; returns the streaming query."""
    index = SnapshotIndex(spark, tables_root)
    writer = stream.writeStream.foreachBatch(answer_batches(index, sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ANSWER_COLUMNS)


# -- deduplication ----------------------------------------------------------

DEDUPE_COLUMNS = ["request_id", "event_time", "ingest_time", "ip", "channel", "user_agent"]
DEDUPE_SCHEMA = "request_id bigint, event_time timestamp, ingest_time timestamp, ip string, channel string, user_agent string"


def dedupe_batches(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes requests which no earlier batch has passed on.

    Of several deliveries in a batch the earliest ingested one counts.  Ids
    passed on more than the allowance before the batch's oldest record are
    not compared any more.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        order = F.struct("ingest_time", "event_time", "ip", "channel", "user_agent")
        first = batch.groupBy("request_id").agg(F.min(order).alias("r")).select("request_id", "r.*").select(*DEDUPE_COLUMNS)
        seen = earlier_batches(spark, sink, batch_id, DEDUPE_SCHEMA)
        oldest = batch.agg(F.min("ingest_time")).first()[0]
        if oldest is not None:
            seen = seen.filter(F.col("ingest_time") >= F.lit(oldest) - F.expr(LATENESS))
        known = seen.select(F.col("request_id").alias("_id"))
        new = first.join(known, F.col("request_id").eqNullSafe(F.col("_id")), "left_anti")
        new.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def first_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The requests of all batches."""
    return spark.read.schema(DEDUPE_SCHEMA).parquet(sink).select(*DEDUPE_COLUMNS)


# -- running totals ---------------------------------------------------------

TOTALS_SCHEMA = "status string, rows bigint"


def status_batches(index: SnapshotIndex, sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the delivered rows per answer status of all batches so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        answered = geolocate(add_address_column(batch), index.current())
        counts = answered.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
        totals = batch_before(batch.sparkSession, sink, batch_id, TOTALS_SCHEMA).unionByName(counts)
        totals.groupBy("status").agg(F.sum("rows").alias("rows")).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def status_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals after the last batch."""
    stored = spark.read.schema(f"{TOTALS_SCHEMA}, batch_id bigint").parquet(sink)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.filter(F.col("batch_id") == F.lit(last)).select("status", "rows")


# -- windowed distinct counts -----------------------------------------------

WINDOW_KEYS = ["window_start", "country_name"]
WINDOW_SCHEMA = "window_start timestamp, country_name string, requests bigint"
# The watermark follows window starts and drops those that equal it, hence the hour more.
WINDOW_DELAY = "4 days 1 hour"


def window_stream(stream: DataFrame, pieces: DataFrame) -> DataFrame:
    """``request_id, window_start, country_name`` of found requests, each once per hour and country.

    The keys are Spark's streaming state.  They expire when no record of their
    hour can count any more: four days behind the newest event.
    """
    found = geolocate(add_address_column(stream), pieces).filter(F.col("status") == FOUND)
    keys = found.select("request_id", utc_hour("event_time").alias("window_start"), "country_name")
    return keys.withWatermark("window_start", WINDOW_DELAY).dropDuplicates(["request_id", *WINDOW_KEYS])


def window_batches(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the new counts of all windows that a batch of ``window_stream`` changes.

    The counts of hours that can still change are handed on from batch to batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("requests")).withColumn("changed", F.lit(True))
        counts = batch_before(spark, f"{sink}/open", batch_id, WINDOW_SCHEMA).withColumn("changed", F.lit(False)).unionByName(new)
        counts = materialize(counts.groupBy(*WINDOW_KEYS).agg(F.sum("requests").alias("requests"), F.max("changed").alias("changed")))
        counts.filter("changed").drop("changed").write.mode("overwrite").parquet(f"{sink}/updated/batch_id={batch_id}")
        newest = counts.agg(F.max("window_start")).first()[0]
        still_open = F.col("window_start") >= F.lit(newest) - F.expr(f"INTERVAL {WINDOW_DELAY}")
        counts.filter(still_open).drop("changed").write.mode("overwrite").parquet(f"{sink}/open/batch_id={batch_id}")

    return write


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct found requests per hour and country: the last count that a batch wrote for each."""
    updated = spark.read.schema(f"{WINDOW_SCHEMA}, batch_id bigint").parquet(f"{sink}/updated")
    counts = updated.groupBy(*WINDOW_KEYS).agg(F.max_by("requests", "batch_id").alias("requests"))
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "country_name", "requests")


# -- incremental batch ------------------------------------------------------


def processed_mark(spark: SparkSession, output: str) -> dt.datetime | None:
    """The high-water mark: the largest ingest_time of the committed runs."""
    try:
        marks = spark.read.parquet(f"{output.rstrip('/')}/_marks")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return marks.agg(F.max("high_water")).first()[0]


def incremental_run(spark: SparkSession, lookups: DataFrame, tables_root: str, output: str, cutoff: dt.datetime) -> int:
    """One run: geolocate records ingested after the mark and at most ``cutoff``; returns rows added."""
    out = output.rstrip("/")
    mark = processed_mark(spark, out)
    rows = lookups.filter(F.col("ingest_time") <= F.lit(cutoff))
    if mark is not None:
        rows = rows.filter(F.col("ingest_time") > F.lit(mark))
    top = rows.agg(F.max("ingest_time")).first()[0]
    if top is None:
        return 0
    newest = newest_complete_date(read_blocks(spark, tables_root), read_places(spark, tables_root))
    pieces = stored_pieces(spark, tables_root, newest)
    answers = geolocate(add_address_column(rows), pieces).select("request_id", "ingest_time", "status", "country_name", "city_name")
    run = f"run={(mark or dt.datetime(1970, 1, 1)).strftime('%Y%m%dT%H%M%S%f')}"
    answers.write.mode("overwrite").parquet(f"{out}/data/{run}")
    added = spark.read.parquet(f"{out}/data/{run}").count()
    # The mark is written after the data: a run without a mark is redone and replaces its folder.
    spark.createDataFrame([(run, top)], "run string, high_water timestamp").write.mode("overwrite").parquet(f"{out}/_marks/{run}")
    return added


def incremental_output(spark: SparkSession, output: str) -> DataFrame:
    """The appended table: rows of every run that has a mark."""
    out = output.rstrip("/")
    marks = spark.read.parquet(f"{out}/_marks").select("run")
    data = spark.read.parquet(f"{out}/data")
    return data.join(F.broadcast(marks), "run", "left_semi").drop("run")

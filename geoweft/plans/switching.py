"""What a new snapshot would change, and whether the service should switch to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import add_address_column, canonical_network, cidr_range
from ..operators.lookup import FOUND, geolocate
from ..operators.places import complete_dates
from ..operators.ranges import BUCKET_BITS, materialize, maximal_runs, split_by_bucket
from ..session import work_folder
from ..sources.releases import Entry, Publication
from ..sources.tables import DEFAULT_LOCALE, as_date, on_date, read_blocks, read_lookups, read_places
from .address_space import publish_block_index
from .common import two_newest
from .geolocation import stored_pieces
from .ingest import CURATED_BLOCK_COLUMNS, CURATED_PLACE_COLUMNS

INDEX_SCHEMA = (
    "range_lo bigint, range_hi bigint, block_ord bigint, network string, geoname_id bigint, "
    "latitude double, longitude double, snapshot_date date"
)


def stored_indexes(spark: SparkSession, root: str, dates: list[dt.date], index_root: str) -> DataFrame:
    """The block indexes stored in ``index_root``, after building those of ``dates`` that are absent."""
    index = spark.read.schema(INDEX_SCHEMA)
    try:
        stored = {d for d in dates if not on_date(index.parquet(index_root), d).isEmpty()}
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        stored = set()
    absent = sorted(set(dates) - stored)
    if absent:
        publish_block_index(read_blocks(spark, root).filter(F.col("snapshot_date").isin(absent)), index_root)
    return index.parquet(index_root)


def index_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Maximal address runs whose winning network or place id differs between two indexes.

    Both indexes are cut at /16 edges.  Inside a bucket, a window over the
    edges of both carries along the run that each has at an address, so the
    indexes are never joined by range.
    """

    def edges(index: DataFrame, side: str) -> DataFrame:
        block = cidr_range("network")
        pieces = split_by_bucket(index.withColumn("network", canonical_network(block["range_lo"], block["prefix_len"])))
        run = F.struct(F.col("piece_hi").alias("hi"), "network", "geoname_id")
        starts = pieces.select("bucket", F.col("piece_lo").alias("range_lo"), run.alias(side))
        ends = pieces.select("bucket", (F.col("piece_hi") + 1).alias("range_lo"))
        ends = ends.filter(F.shiftright("range_lo", BUCKET_BITS) == F.col("bucket"))
        return starts.unionByName(ends, allowMissingColumns=True)

    both = edges(before, "_a").unionByName(edges(after, "_b"), allowMissingColumns=True)
    both = both.groupBy("bucket", "range_lo").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    w = Window.partitionBy("bucket").orderBy("range_lo")
    bucket_end = (F.col("bucket") + 1) * F.lit(1 << BUCKET_BITS)
    runs = both.select(
        "range_lo",
        (F.coalesce(F.lead("range_lo").over(w), bucket_end) - 1).alias("range_hi"),
        *[F.last(side, ignorenulls=True).over(w).alias(side) for side in ("_a", "_b")],
    )
    values = [
        F.when(F.col(f"_{side}.hi") >= F.col("range_lo"), F.col(f"_{side}.{c}")).alias(f"{c}_{side}")
        for c in ("network", "geoname_id")
        for side in ("a", "b")
    ]
    runs = runs.select("range_lo", "range_hi", *values)
    same = F.col("network_a").eqNullSafe(F.col("network_b")) & F.col("geoname_id_a").eqNullSafe(F.col("geoname_id_b"))
    keys = ["network_a", "network_b", "geoname_id_a", "geoname_id_b"]
    merged = maximal_runs(runs.filter(~same), keys)
    return merged.select(F.col("run_lo").alias("range_lo"), F.col("run_hi").alias("range_hi"), *keys).distinct()


def index_refresh_diff(spark: SparkSession, root: str, date_a=None, date_b=None, index_root: str | None = None) -> DataFrame:
    """Address runs answered from another block or place on ``date_b`` than on ``date_a`` (default: the two newest).

    Reads the indexes stored in ``index_root`` and builds one only if it is absent.
    """
    if date_a is None or date_b is None:
        date_a, date_b = two_newest(read_blocks(spark, root))
    dates = [as_date(d) for d in (date_a, date_b) if d is not None]
    indexes = stored_indexes(spark, root, dates, index_root or work_folder(spark, "block_index"))
    return index_changes(*[indexes.filter(F.col("snapshot_date") == F.lit(d)) for d in (date_a, date_b)])


DECISION_SCHEMA = "served_date date, found_before bigint, lost bigint, accepted boolean, snapshot_date date"


def lost_answers(spark: SparkSession, root: str, served: dt.date, new: dt.date) -> tuple[int, int]:
    """Lookup rows found under the ``served`` snapshot, and how many of them the ``new`` one does not find."""
    asked = add_address_column(read_lookups(spark, root).select("ip")).filter(F.col("address").isNotNull())
    asked = materialize(asked.groupBy("address").agg(F.count(F.lit(1)).alias("lookups")))
    found = geolocate(asked, stored_pieces(spark, root, served)).filter(F.col("status") == FOUND)
    found = materialize(found.select("address", "lookups"))
    again = geolocate(found, stored_pieces(spark, root, new))
    lost = F.sum(F.when(F.col("status") != FOUND, F.col("lookups")).otherwise(0))
    row = again.agg(F.coalesce(F.sum("lookups"), F.lit(0)), F.coalesce(lost, F.lit(0))).first()
    return row[0], row[1]


def guarded_switch(spark: SparkSession, root: str, target: str | None = None, max_lost: float = 0.05) -> DataFrame:
    """Publish each new complete snapshot that keeps the answers of real lookups; returns all decisions.

    A snapshot is accepted if at most the share ``max_lost`` of the lookups
    found under the last accepted one before it would be lost; the first is
    always accepted.  Accepted dates go to ``<target>/curated`` with their
    answer index, so its newest complete date is the one to serve.  Decisions
    are stored in ``<target>/decisions`` after publishing and never taken
    again; a date whose run stopped halfway is judged anew.
    """
    target = (target or work_folder(spark, "guarded_switch")).rstrip("/")
    blocks = read_blocks(spark, root)
    places = read_places(spark, root).filter(F.col("locale_code") == DEFAULT_LOCALE)
    decisions = f"{target}/decisions"
    # An empty write creates the table on the first run and leaves it unchanged later.
    spark.createDataFrame([], DECISION_SCHEMA).write.mode("append").partitionBy("snapshot_date").parquet(decisions)
    decided = {r.snapshot_date: r.accepted for r in spark.read.schema(DECISION_SCHEMA).parquet(decisions).collect()}
    for date in sorted(r[0] for r in complete_dates(blocks, places).collect()):
        if date in decided:
            continue
        served = max((d for d, accepted in decided.items() if accepted and d < date), default=None)
        found, lost = lost_answers(spark, root, served, date) if served else (None, None)
        decided[date] = served is None or lost <= max_lost * found
        if decided[date]:
            publication = Publication(f"{target}/curated")
            publication.write(on_date(blocks, date).select(*CURATED_BLOCK_COLUMNS, "snapshot_date"), "blocks")
            publication.write(on_date(places, date).select(*CURATED_PLACE_COLUMNS, "snapshot_date"), "places")
            publication.write(stored_pieces(spark, root, date).withColumn("snapshot_date", F.lit(date)), "answer_index")
            publication.switch(spark, {date: Entry(True)})
        decision = spark.createDataFrame([(served, found, lost, decided[date])], DECISION_SCHEMA.rpartition(",")[0])
        decision.write.mode("overwrite").parquet(f"{decisions}/snapshot_date={date.isoformat()}")
    stored = spark.read.schema(DECISION_SCHEMA).parquet(decisions)
    return stored.select("snapshot_date", "served_date", "found_before", "lost", "accepted")

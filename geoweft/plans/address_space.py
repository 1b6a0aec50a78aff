"""Jobs over the resolved address space of a snapshot.

All of them start from the block index: disjoint runs, each won by the
covering block with the lowest ord.  Merging, complementing and neighbour
search run inside /16 buckets (bounded windows) with a bounded summary of
at most 2^16 bucket rows where a question crosses buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import add_address_column, canonical_network
from ..operators.joins import lookup_join
from ..operators.lookup import NO_BLOCK, PIECE_BITS
from ..operators.places import first_places
from ..operators.ranges import (
    BUCKET_BITS,
    build_block_index,
    cidr_cover,
    complement_ranges,
    containing_ranges,
    flatten_index,
    materialize,
    maximal_runs,
    parse_blocks,
    prefix_lengths,
    split_by_bucket,
)
from ..operators.store import file_signature, reuse
from ..session import work_folder
from ..sources.tables import BLOCKS, DEFAULT_LOCALE, on_date, read_blocks, read_lookups, read_places, table_path
from .common import date_or_newest
from .geolocation import geolocated

INDEX_COLUMNS = ["range_lo", "range_hi", "block_ord", "network", "geoname_id", "latitude", "longitude"]


def snapshot_index(spark: SparkSession, root: str, date) -> DataFrame:
    """Block index runs of one date: ``range_lo, range_hi, w`` (built once per session and input)."""

    def build() -> DataFrame:
        b = on_date(read_blocks(spark, root), date)
        return materialize(build_block_index(b, ["snapshot_date"]).drop("snapshot_date"))

    return reuse(spark, ("index", file_signature(table_path(root, BLOCKS)), date), build)


def publish_block_index(blocks: DataFrame, target: str) -> DataFrame:
    """Build the index of every snapshot in ``blocks`` and store it partitioned by snapshot date.

    Only the dates present in ``blocks`` are replaced.
    """
    idx = flatten_index(build_block_index(blocks, ["snapshot_date"]))
    (
        idx.repartitionByRange("snapshot_date", "range_lo")
        .sortWithinPartitions("snapshot_date", "range_lo")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(target)
    )
    return blocks.sparkSession.read.schema(idx.schema).parquet(target)


def build_block_index_job(spark: SparkSession, root: str, date=None, target: str | None = None) -> DataFrame:
    """Disjoint address runs of the date, each with its winning block, stored with the date."""
    d = date_or_newest(spark, root, date)
    target = target or work_folder(spark, "block_index")
    stored = publish_block_index(on_date(read_blocks(spark, root), d), target)
    return on_date(stored, d).select(*INDEX_COLUMNS)


def merged_place_ranges_of(index: DataFrame) -> DataFrame:
    """Maximal runs of covered addresses whose winners share a place id (null equals null)."""
    runs = index.select("range_lo", "range_hi", F.col("w.geoname_id").alias("geoname_id"), F.col("w.ord").alias("block_ord"))
    merged = maximal_runs(runs, ["geoname_id"])
    return merged.groupBy("run_lo", "run_hi", "geoname_id").agg(F.countDistinct("block_ord").alias("blocks")).select(
        F.col("run_lo").alias("range_lo"), F.col("run_hi").alias("range_hi"), "geoname_id", "blocks"
    )


def merged_place_ranges(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Resolved address space collapsed into maximal ranges mapping to the same place id."""
    d = date_or_newest(spark, root, date)
    return merged_place_ranges_of(snapshot_index(spark, root, d))


def minimal_cidr_cover(spark: SparkSession, root: str, date=None) -> DataFrame:
    """The merged same-place ranges rewritten as the fewest CIDR blocks."""
    d = date_or_newest(spark, root, date)
    merged = merged_place_ranges_of(snapshot_index(spark, root, d))
    cover = cidr_cover(merged)
    return cover.select(
        canonical_network("cidr_lo", "cidr_len").alias("network"), F.col("cidr_lo").alias("range_lo"), "geoname_id"
    )


def uncovered_ranges(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Maximal address ranges that no well-formed block of the date covers."""
    d = date_or_newest(spark, root, date)
    idx = snapshot_index(spark, root, d)
    gaps = complement_ranges(idx.select("range_lo", "range_hi"))
    return gaps.withColumn("addresses", F.col("range_hi") - F.col("range_lo") + 1)


def coverage_by_country(spark: SparkSession, root: str, date=None, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Addresses and winning blocks per country, after overlaps resolve to the first block."""
    d = date_or_newest(spark, root, date, locale)
    idx = snapshot_index(spark, root, d)
    fp = first_places(
        on_date(read_places(spark, root), d).filter(F.col("locale_code") == locale), group_cols=[], fields=["ord", "country_iso_code"]
    )
    runs = idx.select(
        (F.col("range_hi") - F.col("range_lo") + 1).alias("_n"),
        F.col("w.ord").alias("block_ord"),
        F.when(F.coalesce(F.col("w.geoname_id"), F.lit(0)) != 0, F.col("w.geoname_id")).alias("geoname_id"),
    )
    joined = lookup_join(runs, fp, ["geoname_id"], "left")
    return joined.groupBy(F.col("place.country_iso_code").alias("country_iso_code")).agg(
        F.sum("_n").cast("bigint").alias("addresses"), F.countDistinct("block_ord").alias("blocks")
    )


def ranges_for_place(spark: SparkSession, root: str, geoname_id: int | None = None, date=None) -> DataFrame:
    """All address runs of the date whose winning block has place id ``geoname_id``.

    Without an id, the place whose blocks win the most runs is used.
    """
    d = date_or_newest(spark, root, date)
    idx = snapshot_index(spark, root, d)
    if geoname_id is None:
        top = (
            idx.filter(F.col("w.geoname_id").isNotNull())
            .groupBy(F.col("w.geoname_id").alias("g"))
            .count()
            .orderBy(F.col("count").desc(), F.col("g"))
            .first()
        )
        geoname_id = top["g"] if top else 0
    mine = idx.filter(F.col("w.geoname_id") == F.lit(int(geoname_id)))
    return mine.select("range_lo", "range_hi", F.col("w.ord").alias("block_ord"), F.col("w.network").alias("network"))


def address_in_block_pairs(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Every block row of the date containing each looked-up address, not only the winner."""
    d = date_or_newest(spark, root, date)
    lk = add_address_column(read_lookups(spark, root).select("ip")).filter(F.col("address").isNotNull())
    addresses = materialize(lk.groupBy("address").agg(F.count(F.lit(1)).alias("lookups")))
    blocks = parse_blocks(on_date(read_blocks(spark, root), d)).filter(F.col("range_lo").isNotNull())
    return blocks_of_addresses(addresses, blocks.select("range_lo", "range_hi", "prefix_len", F.col("ord").alias("block_ord")))


def blocks_of_addresses(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """``address, block_ord, lookups`` for every row of ``blocks`` that contains an address.

    Blocks are cut at /24 edges, so an address is shuffled once, not once per
    prefix length, and meets the blocks of its own /24 network only.  Blocks of
    at least a /16 would be cut into many pieces and are matched by prefix.
    """
    is_short = F.col("prefix_len") <= BUCKET_BITS
    pieces = split_by_bucket(blocks.filter(~is_short), bits=PIECE_BITS[-1]).select("bucket", "piece_lo", "piece_hi", "block_ord")
    placed = addresses.withColumn("bucket", F.shiftright("address", PIECE_BITS[-1]))
    pairs = placed.join(pieces, "bucket").filter(F.col("address").between(F.col("piece_lo"), F.col("piece_hi")))
    pairs = pairs.select("address", "block_ord", "lookups")
    short = blocks.filter(is_short).select("range_lo", "prefix_len", "block_ord")
    lengths = prefix_lengths(short)
    if lengths:
        pairs = pairs.unionByName(containing_ranges(addresses, short, "address", [], lengths).select(*pairs.columns))
    return pairs


def gap_neighbors(spark: SparkSession, root: str, date) -> tuple[DataFrame, DataFrame]:
    """Lookups whose address no block covers (``request_id, address``), and the ``block_neighbors`` of these addresses."""
    misses = materialize(geolocated(spark, root, date).filter(F.col("status") == NO_BLOCK).select("request_id", "address"))
    return misses, block_neighbors(spark, root, date, misses.select("address").distinct())


def block_neighbors(spark: SparkSession, root: str, date, addresses: DataFrame) -> DataFrame:
    """The neighbouring blocks of distinct addresses that no block covers.

    Per ``address``: ``below`` (last covered address under it) and ``above``
    (first covered address over it) with the lowest-ord block ending or
    starting there (``_below_ord``/``_above_ord``) and its place id
    (``_below_geo``/``_above_geo``).  Because the address lies in a gap,
    these are its nearest block ends.  They are found inside the address's
    /16 bucket with a bounded window, or else from a table of at most one row
    per /16 bucket (2^16 rows whatever the data size).
    """
    misses = addresses.withColumn("bucket", F.shiftright("address", BUCKET_BITS))
    blocks = parse_blocks(on_date(read_blocks(spark, root), date)).filter(F.col("range_lo").isNotNull())
    idx = snapshot_index(spark, root, date)
    pieces = split_by_bucket(idx.select("range_lo", "range_hi")).select("bucket", "piece_lo", "piece_hi")
    local = ends_around(pieces, misses)
    none = F.lit(None).cast("bigint")
    summary = pieces.groupBy("bucket").agg(F.min("piece_lo").alias("_bmin"), F.max("piece_hi").alias("_bmax"))
    empty = misses.select("bucket").distinct().join(summary, "bucket", "left_anti")
    marks = summary.unionByName(empty.select("bucket", none.alias("_bmin"), none.alias("_bmax")))
    # One row per /16 bucket at most, so this single ordered window is bounded by 2^16 rows.
    earlier = lambda order: Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select(
        "bucket",
        F.max("_bmax").over(earlier(F.col("bucket").asc())).alias("_prev_max"),
        F.min("_bmin").over(earlier(F.col("bucket").desc())).alias("_next_min"),
    )
    near = local.join(F.broadcast(marks), "bucket", "left").select(
        "address",
        F.coalesce("_below", "_prev_max").alias("below"),
        F.coalesce("_above", "_next_min").alias("above"),
    )
    first_row = F.min(F.struct("ord", "geoname_id"))
    ends = blocks.groupBy(F.col("range_hi").alias("below")).agg(first_row.alias("_b"))
    starts = blocks.groupBy(F.col("range_lo").alias("above")).agg(first_row.alias("_a"))
    near = near.join(ends, "below", "left").join(starts, "above", "left")
    near = near.select(
        "address",
        "below",
        "above",
        F.col("_b.ord").alias("_below_ord"),
        F.col("_b.geoname_id").alias("_below_geo"),
        F.col("_a.ord").alias("_above_ord"),
        F.col("_a.geoname_id").alias("_above_geo"),
    )
    return materialize(near)


def ends_around(pieces: DataFrame, misses: DataFrame) -> DataFrame:
    """``misses`` with the nearest covered addresses in their /16 bucket, ``_below`` and ``_above`` (null if there is none)."""
    none = F.lit(None).cast("bigint")
    events = (
        pieces.select("bucket", F.col("piece_lo").alias("pos"), none.alias("_end"), F.col("piece_lo").alias("_start"), none.alias("address"))
        .unionByName(pieces.select("bucket", F.col("piece_hi").alias("pos"), F.col("piece_hi").alias("_end"), none.alias("_start"), none.alias("address")))
        .unionByName(misses.select("bucket", F.col("address").alias("pos"), none.alias("_end"), none.alias("_start"), "address"))
    )
    # Each side reads its window from its own end, so that a row takes one step and not one per row after it.
    so_far = lambda order: Window.partitionBy("bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = (
        events.withColumn("_below", F.max("_end").over(so_far(F.col("pos").asc())))
        .withColumn("_above", F.min("_start").over(so_far(F.col("pos").desc())))
        .filter(F.col("address").isNotNull())
    )
    return both.select("bucket", "address", "_below", "_above")


def nearest_blocks(near: DataFrame) -> DataFrame:
    """The nearer neighbour of each address, the one below on a tie: ``address, block_ord, geoname_id, distance``."""
    below = F.col("address") - F.col("below")
    above = F.col("above") - F.col("address")
    take_below = F.col("below").isNotNull() & (F.col("above").isNull() | (below <= above))
    sides = (("block_ord", "_below_ord", "_above_ord"), ("geoname_id", "_below_geo", "_above_geo"))
    nearer = [F.when(take_below, F.col(b)).otherwise(F.col(a)).alias(name) for name, b, a in sides]
    return near.select("address", *nearer, F.when(take_below, below).otherwise(above).alias("distance"))


def nearest_block_for_misses(spark: SparkSession, root: str, date=None) -> DataFrame:
    """For lookups whose address no block covers, the nearest block in address order.

    Ties go to the block below, then to the lowest ord; null when the date
    has no blocks.
    """
    d = date_or_newest(spark, root, date)
    g, near = gap_neighbors(spark, root, d)
    answer = nearest_blocks(near).drop("geoname_id")
    return lookup_join(g, answer, ["address"], "left").select("request_id", "address", "block_ord", "distance")

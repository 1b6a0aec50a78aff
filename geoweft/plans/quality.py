"""Data-quality jobs over landed blocks and places.

Row-level checks are plain expressions.  Checks that relate rows to each
other (repeated ids, overlapping ranges) use aggregations or prefix
equi-joins, never a comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import has_geoname
from ..functions.geo import haversine_km
from ..functions.text import WHITE_SPACE, is_blank
from ..operators.ranges import containing_ranges, materialize, parse_blocks, prefix_lengths, well_formed_blocks
from ..session import work_folder
from ..sources.files import write_curated
from ..sources.tables import NAME_COLUMNS, on_date, read_blocks, read_places
from .common import date_or_newest
from .ingest import clean_blocks


def _reasons(*pairs: tuple[F.Column, str]) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]), lambda x: x.isNotNull())


def block_reasons(blocks: DataFrame) -> DataFrame:
    """Each block row with ``reasons``, the array of checks it fails."""
    b = parse_blocks(blocks)
    missing = F.col("network").isNull() | (F.regexp_replace("network", rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "") == "")
    return b.withColumn(
        "reasons",
        _reasons(
            (missing, "network_missing"),
            (~missing & F.col("range_lo").isNull(), "network_malformed"),
            (~has_geoname("geoname_id"), "geoname_missing"),
            (F.col("latitude").isNull() | F.col("longitude").isNull(), "coordinates_missing"),
            (
                (F.col("latitude") < -90) | (F.col("latitude") > 90) | (F.col("longitude") < -180) | (F.col("longitude") > 180),
                "coordinates_out_of_range",
            ),
        ),
    )


def quarantine_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed blocks into (quarantine rows with a reason each, rows that may go on to cleaning).

    Rows with a network problem are held back; rows whose only problems are
    the place id or coordinates still serve lookups and flow on.
    """
    r = block_reasons(blocks)
    quarantined = r.select("ord", "snapshot_date", "network", F.explode("reasons").alias("reason"))
    network_bad = F.array_contains("reasons", "network_missing") | F.array_contains("reasons", "network_malformed")
    passed = r.filter(~network_bad).select(*blocks.columns)
    return quarantined, passed


def quarantine_bad_blocks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write quarantined block rows with their reasons to their own table and return it.

    Rows without network problems go on to cleaning: the served columns of
    them land in ``<target>/blocks``, by snapshot date.
    """
    quarantined, passed = quarantine_blocks(read_blocks(spark, root))
    target = target or work_folder(spark, "quarantine_bad_blocks")
    write_curated(clean_blocks(passed, "ord", "snapshot_date"), target, "blocks")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def place_reasons(places: DataFrame) -> DataFrame:
    """Each place row with ``reasons``: geoname_missing, duplicate_id, blank_name."""
    first = (
        places.filter(F.col("geoname_id").isNotNull())
        .groupBy("snapshot_date", "locale_code", "geoname_id")
        .agg(F.min("ord").alias("_first_ord"))
    )
    p = places.join(first, ["snapshot_date", "locale_code", "geoname_id"], "left")
    blank = F.lit(False)
    for c in NAME_COLUMNS:
        blank = blank | is_blank(c)
    return p.withColumn(
        "reasons",
        _reasons(
            (F.col("geoname_id").isNull(), "geoname_missing"),
            (F.col("_first_ord").isNotNull() & (F.col("ord") > F.col("_first_ord")), "duplicate_id"),
            (blank, "blank_name"),
        ),
    )


def quarantine_bad_places(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write quarantined place rows with their reasons to their own table and return it."""
    r = place_reasons(read_places(spark, root))
    out = r.select("ord", "snapshot_date", "locale_code", "geoname_id", F.explode("reasons").alias("reason"))
    target = target or work_folder(spark, "quarantine_bad_places")
    out.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def overlap_flags(blocks: DataFrame, group_cols=("snapshot_date",)) -> DataFrame:
    """Well-formed rows with ``overlapping``: another well-formed row's range shares an address.

    Ranges nest or are disjoint, so a row overlaps when its range occurs
    twice, has a strict ancestor, or has a strict descendant.  Ancestors are
    found by a prefix equi-join against the distinct ranges.
    """
    group_cols = list(group_cols)
    b = well_formed_blocks(blocks)
    ranges = materialize(b.groupBy(*group_cols, "range_lo", "prefix_len").agg(F.count(F.lit(1)).alias("_copies")))
    lengths = prefix_lengths(ranges)
    probe = ranges.select(*group_cols, F.col("range_lo").alias("_child_lo"), F.col("prefix_len").alias("_child_len"))
    hits = containing_ranges(
        probe, ranges.select(*group_cols, "range_lo", "prefix_len"), "_child_lo", group_cols, lengths
    ).filter(F.col("prefix_len") < F.col("_child_len"))
    with_ancestor = hits.select(*group_cols, F.col("_child_lo").alias("range_lo"), F.col("_child_len").alias("prefix_len")).distinct()
    with_descendant = hits.select(*group_cols, "range_lo", "prefix_len").distinct()
    flagged = (
        ranges.join(with_ancestor.withColumn("_anc", F.lit(True)), [*group_cols, "range_lo", "prefix_len"], "left")
        .join(with_descendant.withColumn("_desc", F.lit(True)), [*group_cols, "range_lo", "prefix_len"], "left")
        .select(
            *group_cols,
            "range_lo",
            "prefix_len",
            ((F.col("_copies") > 1) | F.col("_anc").isNotNull() | F.col("_desc").isNotNull()).alias("overlapping"),
        )
    )
    return b.join(flagged, [*group_cols, "range_lo", "prefix_len"], "inner")


def block_snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality figures of landed blocks."""
    blocks = read_blocks(spark, root)
    places = read_places(spark, root)
    ids = places.filter(F.col("geoname_id").isNotNull()).select("snapshot_date", "geoname_id").distinct()
    b = parse_blocks(blocks)
    b = b.join(ids.withColumn("_known", F.lit(True)), ["snapshot_date", "geoname_id"], "left")
    repeated = (
        blocks.filter(F.col("network").isNotNull())
        .groupBy("snapshot_date", "network")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .groupBy("snapshot_date")
        .agg(F.sum("_n").alias("repeated_network"))
    )
    overlapping = (
        overlap_flags(blocks).groupBy("snapshot_date").agg(F.sum(F.col("overlapping").cast("long")).alias("overlapping"))
    )
    base = b.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("range_lo").isNull().cast("long")).alias("malformed"),
        F.sum((~has_geoname("geoname_id")).cast("long")).alias("missing_geoname"),
        F.sum((has_geoname("geoname_id") & F.col("_known").isNull()).cast("long")).alias("dangling_geoname"),
    )
    out = base.join(repeated, "snapshot_date", "left").join(overlapping, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        "rows",
        "malformed",
        "missing_geoname",
        "dangling_geoname",
        F.coalesce("repeated_network", F.lit(0)).cast("bigint").alias("repeated_network"),
        F.coalesce("overlapping", F.lit(0)).cast("bigint").alias("overlapping"),
    )


def dangling_block_places(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Block rows of the date whose usable id has no place row that day (any locale)."""
    d = date_or_newest(spark, root, date)
    b = on_date(read_blocks(spark, root), d).filter(has_geoname("geoname_id"))
    ids = on_date(read_places(spark, root), d).select("geoname_id").filter(F.col("geoname_id").isNotNull()).distinct()
    return b.join(ids, "geoname_id", "left_anti").select("ord", "network", "geoname_id")


def duplicate_place_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place ids with two or more rows in one day's file of one locale."""
    p = read_places(spark, root).filter(F.col("geoname_id").isNotNull())
    agg = p.groupBy("snapshot_date", "locale_code", "geoname_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("city_name").alias("city_names"),
        F.min("ord").alias("first_ord"),
    )
    return agg.filter(F.col("rows") >= 2)


def overlapping_block_pairs(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Every pair of block rows of the date whose ranges overlap, with which contains which.

    Each row meets only the rows whose range contains its own (a prefix
    equi-join), so the work is proportional to the pairs reported.
    """
    d = date_or_newest(spark, root, date)
    b = parse_blocks(on_date(read_blocks(spark, root), d)).filter(F.col("range_lo").isNotNull())
    inner = b.select(F.col("ord").alias("_inner_ord"), F.col("network").alias("_inner_net"), F.col("range_lo").alias("_inner_lo"), F.col("prefix_len").alias("_inner_len"))
    outer = b.select("range_lo", "prefix_len", F.col("ord").alias("_outer_ord"), F.col("network").alias("_outer_net"))
    lengths = prefix_lengths(b)
    pairs = containing_ranges(inner, outer, "_inner_lo", [], lengths).filter(F.col("_outer_ord") != F.col("_inner_ord"))
    # Only ranges at most as long as the inner one contain it; equal ranges are
    # found from both sides, so each unordered pair is kept once.
    pairs = pairs.filter(
        (F.col("prefix_len") < F.col("_inner_len"))
        | ((F.col("prefix_len") == F.col("_inner_len")) & (F.col("_outer_ord") < F.col("_inner_ord")))
    )
    same = F.col("prefix_len") == F.col("_inner_len")
    outer_first = F.col("_outer_ord") < F.col("_inner_ord")
    return pairs.select(
        F.least("_outer_ord", "_inner_ord").alias("ord_a"),
        F.greatest("_outer_ord", "_inner_ord").alias("ord_b"),
        F.when(outer_first, F.col("_outer_net")).otherwise(F.col("_inner_net")).alias("network_a"),
        F.when(outer_first, F.col("_inner_net")).otherwise(F.col("_outer_net")).alias("network_b"),
        F.when(same, F.lit("same")).when(outer_first, F.lit("a_contains_b")).otherwise(F.lit("b_contains_a")).alias("relation"),
    )


def blocks_per_prefix_length(spark: SparkSession, root: str) -> DataFrame:
    """Rows and addresses per snapshot and prefix length (null for malformed networks)."""
    b = parse_blocks(read_blocks(spark, root).select("snapshot_date", "network"))
    size = F.when(F.col("prefix_len").isNotNull(), F.col("range_hi") - F.col("range_lo") + 1)
    return b.groupBy("snapshot_date", "prefix_len").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum(size).cast("bigint").alias("addresses")
    )


def block_coordinate_outliers(spark: SparkSession, root: str, date=None, max_km: float = 500.0) -> DataFrame:
    """Block rows lying more than ``max_km`` from the lower-median centre of their place's blocks.

    The lower median (the value at position ceil(n/2)) is ``percentile_disc``,
    an exact aggregate that combines partial value counts map-side, so a
    place with very many blocks never gathers its rows in one task.
    """
    d = date_or_newest(spark, root, date)
    b = on_date(read_blocks(spark, root), d).filter(
        has_geoname("geoname_id") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("ord", "geoname_id", "latitude", "longitude")
    centre = b.groupBy("geoname_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latitude)").alias("_lat_c"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY longitude)").alias("_lon_c"),
    )
    out = b.join(centre, "geoname_id").withColumn(
        "distance_km", haversine_km("latitude", "longitude", "_lat_c", "_lon_c")
    )
    return out.filter(F.col("distance_km") > max_km).select("ord", "geoname_id", "distance_km")

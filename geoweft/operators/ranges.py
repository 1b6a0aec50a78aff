"""Address-range operators: parsing blocks, resolving overlaps, merging runs.

All of them work on disjoint or laminar (nested-or-disjoint) ranges of the
32-bit address space and never compare all pairs of a group.  The tools:

* **Prefix equi-joins.**  A CIDR block is fixed by ``(range_lo, prefix_len)``
  and an address lies in at most one block of each length, so "which blocks
  contain this address" is an equi-join on ``(address masked to len, len)``
  over the (at most 33) lengths present.
* **/16 buckets.**  Ranges are cut at 2^16-address bucket edges, so windows
  partitioned by bucket hold at most 65,537 rows whatever the data size.
* **Hierarchical run merging.**  Adjacent pieces are merged inside /16
  buckets, then inside /8 groups, then once globally; each level only sees
  the runs touching its group edges (at most two per group), so the last
  level never sees more than 512 rows.

Every operator takes ``group_cols`` (usually ``['snapshot_date']``) so that
many snapshots are processed in one pass, in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..functions.address import NETWORK_PATTERN, add_cidr_columns, mask_to_prefix
from .joins import checked_broadcast

BUCKET_BITS = 16
# Whether Spark removes the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Payload of the winning block carried through the index.
WINNER_FIELDS = ["ord", "network", "geoname_id", "latitude", "longitude", "accuracy_radius"]


def parse_blocks(blocks: DataFrame, network: str = "network") -> DataFrame:
    """Add ``prefix_len, range_lo, range_hi, host_bits_set`` (null when malformed).

    Built in stages so each regex and each number is computed once per row.
    """
    return add_cidr_columns(blocks, network)


def well_formed_blocks(blocks: DataFrame) -> DataFrame:
    """Parsed blocks with a well-formed network only; null or 0 ids are kept.

    The text is checked ahead: Spark would repeat all the parsing for a filter on its result.
    """
    return parse_blocks(blocks.filter(F.col("network").rlike(NETWORK_PATTERN)))


def split_by_bucket(df: DataFrame, lo: str = "range_lo", hi: str = "range_hi", bits: int = BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket it touches): ``bucket, piece_lo, piece_hi`` added.

    A range spanning k buckets gives k rows; disjoint ranges give at most
    (ranges + buckets) pieces in total.
    """
    size = 1 << bits
    return (
        df.withColumn("bucket", F.explode(F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))))
        .withColumn("piece_lo", F.greatest(F.col(lo), F.col("bucket") * F.lit(size)))
        .withColumn("piece_hi", F.least(F.col(hi), (F.col("bucket") + 1) * F.lit(size) - 1))
    )


def _merge_level(runs: DataFrame, group_cols: list[str], keys: list[str], group_bits: int) -> DataFrame:
    """Merge adjacent runs with equal keys inside /group_bits address groups.

    Input ``lo, hi, keys``; output adds ``new_lo, new_hi``.
    """
    g = F.shiftright(F.col("lo"), 32 - group_bits) if group_bits > 0 else F.lit(0).cast("bigint")
    runs = runs.withColumn("_grp", g)
    w = Window.partitionBy(*group_cols, "_grp").orderBy("lo")
    prev_hi = F.lag("hi").over(w)
    same_keys = F.lit(True)
    for k in keys:
        same_keys = same_keys & F.lag(k).over(w).eqNullSafe(F.col(k))
    starts = prev_hi.isNull() | (prev_hi + 1 != F.col("lo")) | ~same_keys
    runs = runs.withColumn("_start", starts)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("new_lo", F.max(F.when(F.col("_start"), F.col("lo"))).over(upto))
    w_run = Window.partitionBy(*group_cols, "_grp", "new_lo")
    runs = runs.withColumn("new_hi", F.max("hi").over(w_run))
    return runs.drop("_start")


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and cut its lineage.

    Nothing reads the shuffle files behind it after that, so Spark removes them
    at once instead of when the driver next collects garbage.
    """
    conf = df.sparkSession.conf
    checkpoint_root(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for queries made under it, so ``df`` itself keeps its files when it is run elsewhere.
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def maximal_runs(
    df: DataFrame,
    keys: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    lo: str = "range_lo",
    hi: str = "range_hi",
) -> DataFrame:
    """Attach ``run_lo, run_hi``: the maximal run of adjacent rows with equal keys.

    ``df`` holds disjoint ranges per group; two rows are adjacent when one
    ends right before the other starts.  Keys compare null-safe.  Each row
    keeps all its columns and gains the bounds of the run it belongs to.
    """
    keys, group_cols = list(keys), list(group_cols)
    base = df.select(*group_cols, F.col(lo).alias("_row_lo"), F.col(hi).alias("_row_hi"), *keys)
    pieces = split_by_bucket(base, "_row_lo", "_row_hi").select(
        *group_cols, "_row_lo", F.col("piece_lo").alias("lo"), F.col("piece_hi").alias("hi"), *keys
    )
    # Level /16: merge pieces inside each bucket (at most 65,536 per window).
    lvl = materialize(
        _merge_level(pieces, group_cols, keys, BUCKET_BITS).select(
            *group_cols, "_row_lo", "lo", "new_lo", "new_hi", *keys
        )
    )
    # Only runs touching a bucket edge can grow further: at most two per bucket.
    current = (
        lvl.filter(F.col("lo") == F.col("new_lo"))
        .select(*group_cols, F.col("new_lo").alias("lo"), F.col("new_hi").alias("hi"), *keys)
    )
    mapping = lvl.select(*group_cols, "_row_lo", "lo", F.col("new_lo").alias("run_lo"), F.col("new_hi").alias("run_hi"))
    prev_bits = BUCKET_BITS
    for bits in (8, 0):
        span = F.lit(1 << (32 - prev_bits)).cast("bigint")
        edge = current.filter((F.pmod(F.col("lo"), span) == 0) | (F.pmod(F.col("hi") + 1, span) == 0))
        level = _merge_level(edge, group_cols, keys, bits).select(*group_cols, "lo", "new_lo", "new_hi", *keys)
        moved = level.select(
            *[F.col(c).alias(f"_m_{c}") for c in group_cols],
            F.col("lo").alias("_old_lo"),
            F.col("new_lo").alias("_lo2"),
            F.col("new_hi").alias("_hi2"),
        )
        if not group_cols:
            # One group: at most two edge runs per /16 bucket, 2^17 rows whatever the data size.
            moved = F.broadcast(moved)
        mapping = (
            mapping.join(moved, [*[F.col(c) == F.col(f"_m_{c}") for c in group_cols], F.col("run_lo") == F.col("_old_lo")], "left")
            .select(
                *group_cols,
                "_row_lo",
                "lo",
                F.coalesce("_lo2", "run_lo").alias("run_lo"),
                F.coalesce("_hi2", "run_hi").alias("run_hi"),
            )
        )
        current = level.filter(F.col("lo") == F.col("new_lo")).select(
            *group_cols, F.col("new_lo").alias("lo"), F.col("new_hi").alias("hi"), *keys
        )
        prev_bits = bits
    first_piece = mapping.filter(F.col("lo") == F.col("_row_lo")).select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_row_lo", "run_lo", "run_hi"
    )
    cond = [df[c] == first_piece[f"_g_{c}"] for c in group_cols] + [df[lo] == first_piece["_row_lo"]]
    return df.join(first_piece, cond, "inner").drop(*[f"_g_{c}" for c in group_cols], "_row_lo")


def distinct_ranges(blocks: DataFrame, group_cols: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """One row per distinct block range: ``range_lo, prefix_len, range_hi, w``.

    ``w`` is the struct of the lowest-ord row with that range (its fields are
    ``WINNER_FIELDS``).  A partial aggregation, so repeated copies of one
    network collapse map-side.
    """
    group_cols = list(group_cols)
    payload = F.struct(*[F.col(c) for c in WINNER_FIELDS])
    return (
        well_formed_blocks(blocks)
        .groupBy(*group_cols, "range_lo", "prefix_len")
        .agg(F.min(payload).alias("w"), F.max("range_hi").alias("range_hi"))
    )


def prefix_lengths(ranges: DataFrame) -> list[int]:
    """The distinct prefix lengths present (at most 33 values)."""
    return sorted(r[0] for r in ranges.select("prefix_len").distinct().collect())


def containing_ranges(
    points: DataFrame,
    ranges: DataFrame,
    point_col: str,
    group_cols: Sequence[str] = (),
    lengths: Sequence[int] | None = None,
) -> DataFrame:
    """Pair each point with every range (of ``ranges``) that contains it.

    ``ranges`` needs ``range_lo`` and ``prefix_len``.  Each point is tried
    once per prefix length present, as an equi-join on the masked address,
    so a point meets only the ranges that really contain it.

    A short prefix may hold nearly all points, which would put them into one
    task.  Such ranges are broadcast where their checked number allows it, so
    those points stay where they are.
    """
    group_cols = list(group_cols)
    if lengths is None:
        lengths = prefix_lengths(ranges)
    if not lengths:
        # No ranges at all: any length finds nothing.
        lengths = [32]
    probe = F.explode(
        F.array(*[F.struct(F.lit(n).alias("_len"), mask_to_prefix(point_col, n).alias("_key")) for n in lengths])
    )
    exploded = points.withColumn("_probe", probe).select("*", "_probe._len", "_probe._key").drop("_probe")
    r = ranges.withColumnRenamed("range_lo", "_key").withColumnRenamed("prefix_len", "_len")
    keys = [*group_cols, "_key", "_len"]
    is_short = F.col("_len") <= BUCKET_BITS
    short = checked_broadcast(r.filter(is_short)) if min(lengths) <= BUCKET_BITS else None
    if short is None:
        joined = exploded.join(r, keys, "inner")
    else:
        joined = exploded.filter(is_short).join(short, keys, "inner")
        joined = joined.unionByName(exploded.filter(~is_short).join(r.filter(~is_short), keys, "inner"))
    return joined.withColumn("range_lo", F.col("_key")).withColumn("prefix_len", F.col("_len")).drop("_key", "_len")


def winner_intervals(blocks: DataFrame, group_cols: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """Elementary covered intervals with their winning block.

    Output ``group_cols, range_lo, range_hi, w``: disjoint intervals, cut at
    every block edge and every /16 edge inside coarse blocks, each with
    ``w`` the struct of the lowest-ord block that covers it.
    """
    group_cols = list(group_cols)
    ranges = materialize(distinct_ranges(blocks, group_cols))
    coarse = ranges.filter(F.col("prefix_len") <= BUCKET_BITS)
    fine = ranges.filter(F.col("prefix_len") > BUCKET_BITS)
    # Best coarse block of each /16 bucket.  At most 2^16 rows per group.
    cover = (
        coarse.withColumn("bucket", F.explode(F.sequence(F.shiftright("range_lo", 16), F.shiftright("range_hi", 16))))
        .groupBy(*group_cols, "bucket")
        .agg(F.min("w").alias("cw"))
    )
    size = F.lit(1 << BUCKET_BITS).cast("bigint")
    points = (
        fine.select(*group_cols, F.shiftright("range_lo", 16).alias("bucket"), F.col("range_lo").alias("p"))
        .unionByName(fine.select(*group_cols, F.shiftright("range_hi", 16).alias("bucket"), (F.col("range_hi") + 1).alias("p")))
        .unionByName(cover.select(*group_cols, "bucket", (F.col("bucket") * size).alias("p")))
        .unionByName(cover.select(*group_cols, "bucket", ((F.col("bucket") + 1) * size).alias("p")))
        .distinct()
    )
    w = Window.partitionBy(*group_cols, "bucket").orderBy("p")
    intervals = (
        points.withColumn("_next", F.lead("p").over(w))
        .filter(F.col("_next").isNotNull())
        .select(*group_cols, "bucket", F.col("p").alias("range_lo"), (F.col("_next") - 1).alias("range_hi"))
    )
    lengths = [n for n in prefix_lengths(fine)] or [32]
    fine_hits = containing_ranges(
        intervals.withColumn("_start", F.col("range_lo")),
        fine.select(*group_cols, "range_lo", "prefix_len", F.col("w").alias("cand")),
        "_start",
        group_cols,
        lengths,
    ).select(*group_cols, "bucket", F.col("_start").alias("range_lo"), "range_hi", "cand")
    cover_hits = intervals.join(cover, [*group_cols, "bucket"], "inner").select(
        *group_cols, "bucket", "range_lo", "range_hi", F.col("cw").alias("cand")
    )
    return materialize(
        fine_hits.unionByName(cover_hits)
        .groupBy(*group_cols, "range_lo", "range_hi")
        .agg(F.min("cand").alias("w"))
    )


def build_block_index(blocks: DataFrame, group_cols: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """Resolve overlapping blocks into disjoint runs, each with its winning block.

    Every covered address is won by the covering block with the lowest
    ``ord``; the output has one row per maximal run of consecutive addresses
    with the same winner: ``group_cols, range_lo, range_hi, w`` (winner struct).
    """
    group_cols = list(group_cols)
    iv = winner_intervals(blocks, group_cols).withColumn("_winner", F.col("w.ord"))
    runs = maximal_runs(iv, ["_winner"], group_cols)
    return runs.groupBy(*group_cols, "run_lo", "run_hi").agg(F.min("w").alias("w")).select(
        *group_cols, F.col("run_lo").alias("range_lo"), F.col("run_hi").alias("range_hi"), "w"
    )


def flatten_index(index: DataFrame, group_cols: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """Index rows in the published column layout."""
    return index.select(
        *group_cols,
        "range_lo",
        "range_hi",
        F.col("w.ord").alias("block_ord"),
        F.col("w.network").alias("network"),
        F.col("w.geoname_id").alias("geoname_id"),
        F.col("w.latitude").alias("latitude"),
        F.col("w.longitude").alias("longitude"),
    )


def complement_ranges(covered: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The maximal runs of the address space not covered by any input range.

    ``covered`` holds disjoint ``range_lo, range_hi`` per group; the groups
    are those present in ``covered``.  Gaps are found inside /16 buckets
    (bounded windows), whole empty buckets are added, and adjacent gaps are
    merged across buckets.
    """
    group_cols = list(group_cols)
    size = 1 << BUCKET_BITS
    pieces = split_by_bucket(covered.select(*group_cols, "range_lo", "range_hi")).select(
        *group_cols, "bucket", "piece_lo", "piece_hi"
    )
    w = Window.partitionBy(*group_cols, "bucket").orderBy("piece_lo")
    bstart = F.col("bucket") * F.lit(size)
    bend = bstart + F.lit(size - 1)
    prev_hi = F.lag("piece_hi").over(w)
    inner_gaps = pieces.select(
        *group_cols,
        F.coalesce(prev_hi + 1, bstart).alias("range_lo"),
        (F.col("piece_lo") - 1).alias("range_hi"),
    )
    last = F.lead("piece_lo").over(w)
    tail_gaps = pieces.withColumn("_next", last).filter(F.col("_next").isNull()).select(
        *group_cols, (F.col("piece_hi") + 1).alias("range_lo"), bend.alias("range_hi")
    )
    groups = covered.select(*group_cols).distinct() if group_cols else None
    n_buckets = 1 << (32 - BUCKET_BITS)
    if groups is not None:
        # One row per (group, bucket): 2^16 per snapshot, independent of the data size.
        all_buckets = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1).cast("bigint"))))
    else:
        all_buckets = covered.sparkSession.range(0, n_buckets).withColumnRenamed("id", "bucket")
    used = pieces.select(*group_cols, "bucket").distinct()
    empty = all_buckets.join(used, [*group_cols, "bucket"], "left_anti").select(
        *group_cols, bstart.alias("range_lo"), bend.alias("range_hi")
    )
    gaps = inner_gaps.unionByName(tail_gaps).unionByName(empty).filter(F.col("range_lo") <= F.col("range_hi"))
    merged = maximal_runs(gaps, [], group_cols)
    return merged.select(*group_cols, "run_lo", "run_hi").distinct().select(
        *group_cols, F.col("run_lo").alias("range_lo"), F.col("run_hi").alias("range_hi")
    )


def _trailing_zeros(x: F.Column) -> F.Column:
    """Number of trailing zero bits of a non-negative bigint, 32 for 0 (capped)."""
    lowest = x.bitwiseAND(-x)
    return F.least(F.bit_count(lowest - 1), F.lit(32))


def _floor_log2(x: F.Column) -> F.Column:
    """floor(log2(x)) for x >= 1, exactly, by smearing the top bit down."""
    v = x
    for shift in (1, 2, 4, 8, 16, 32):
        v = v.bitwiseOR(F.shiftright(v, shift))
    return F.bit_count(v) - 1


def cidr_cover(df: DataFrame, lo: str = "range_lo", hi: str = "range_hi") -> DataFrame:
    """Split each range into the fewest aligned CIDR blocks covering it exactly.

    Adds ``cidr_lo`` and ``cidr_len`` (one row per block).  The range is cut
    from its low end, each step taking the largest aligned block that starts
    there and still fits; this greedy cut is the unique minimal decomposition
    and needs at most 62 steps, run as a native array fold.
    """
    block_t = "array<struct<cidr_lo:bigint,cidr_len:int>>"
    end = F.col(hi).cast("bigint")

    def step(acc, _i):
        pos = acc["pos"]
        k = F.least(_trailing_zeros(pos), _floor_log2(end - pos + 1))
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), k.cast("int"))
        grown = F.struct(
            (pos + size).alias("pos"),
            F.array_append(acc["out"], F.struct(pos.alias("cidr_lo"), (F.lit(32) - k).cast("int").alias("cidr_len"))).alias(
                "out"
            ),
        )
        return F.when(pos > end, acc).otherwise(grown)

    folded = F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.struct(F.col(lo).cast("bigint").alias("pos"), F.array().cast(block_t).alias("out")),
        step,
    )
    return df.withColumn("_cidr", F.explode(folded["out"])).select("*", "_cidr.cidr_lo", "_cidr.cidr_len").drop("_cidr")

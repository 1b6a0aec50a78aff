"""Geolocation of addresses: the answer index and the probe join.

The lookup resolves everything it can once, on the block side:

1. ``answer_index`` resolves overlapping blocks into disjoint runs (each with
   its lowest-ord winner), attaches the winner's first place row and decides
   the status and the four names of every run.
2. ``index_pieces`` cuts the runs into pieces of mixed size: a /8 or /16
   network that lies within one run is one piece, and only the rest is cut at
   /24 edges.  A /24 holds at most 256 disjoint pieces, so a probe meets at most
   256 candidates on its bucket key and keeps the one whose range holds it.
3. ``match_index`` looks up the piece size at each probe's /16 network, in a
   table of at most 65,536 narrow rows, and joins probes to the pieces on the
   address cut to that size.  A piece table within the
   broadcast limit (checked by counting) is broadcast and probes never
   shuffle.  For a larger one they are shuffled once, by the network of their
   piece; those of a frequent network are dealt over several tasks.

Status of a probe, in order: ``invalid_ip`` (address does not parse),
``no_block`` (no block covers it), ``no_geoname`` (the winner's id is null
or 0; later blocks are not tried), ``no_location`` (no place row has the id),
``found``.  Names: the place's values for found (nulls stay null), null for
no_location and 'not found' otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.address import has_geoname
from ..sources.tables import NAME_COLUMNS
from .joins import BROADCAST_ROWS, HOT_KEY_ROWS, checked_broadcast, hot_keys, lookup_join
from .ranges import build_block_index, materialize

INVALID_IP = "invalid_ip"
NO_BLOCK = "no_block"
NO_GEONAME = "no_geoname"
NO_LOCATION = "no_location"
FOUND = "found"
NO_SNAPSHOT = "no_snapshot"
# The answer the lookup service gives for every name when no place applies.
NOT_FOUND = "not found"

# Host bits of the pieces: those of /8, /16 and /24 networks.
PIECE_BITS = (24, 16, 8)
# Tasks over which probes without a match are dealt.
UNMATCHED_SLICES = 1024


def answer_index(
    blocks: DataFrame,
    first_place: DataFrame,
    group_cols: Sequence[str] = ("snapshot_date",),
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """The block index of ``blocks`` with its answers (see ``with_answers``)."""
    index = build_block_index(blocks, group_cols)
    return with_answers(index, first_place, group_cols, broadcast_rows=broadcast_rows, hot_key_rows=hot_key_rows)


def with_answers(
    index: DataFrame,
    first_place: DataFrame,
    group_cols: Sequence[str] = ("snapshot_date",),
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Resolved runs with winner ``w``, place struct ``place`` and ``status``.

    ``first_place`` is ``group_cols, geoname_id, place`` with one row per id
    (see ``first_places``), already restricted to one locale.
    """
    group_cols = list(group_cols)
    usable = has_geoname(F.col("w.geoname_id"))
    idx = index.withColumn("_usable", usable).withColumn("geoname_id", F.when(F.col("_usable"), F.col("w.geoname_id")))
    dim = first_place.select(*group_cols, "geoname_id", "place")
    joined = lookup_join(
        idx, dim, [*group_cols, "geoname_id"], "left", broadcast_rows=broadcast_rows, hot_key_rows=hot_key_rows
    )
    status = (
        F.when(~F.col("_usable"), F.lit(NO_GEONAME)).when(F.col("place").isNull(), F.lit(NO_LOCATION)).otherwise(F.lit(FOUND))
    )
    return joined.withColumn("status", status).select(*group_cols, "range_lo", "range_hi", "w", "place", "status")


def _cut(lo: Column, hi: Column, sizes: Sequence[int]) -> Column:
    """The range as an array of (bits, bucket, lo, hi): whole networks of the first size, and what is left in smaller ones."""
    bits, *smaller = sizes
    piece = lambda b: F.struct(
        F.lit(bits).alias("bits"),
        b.alias("bucket"),
        F.greatest(lo, F.shiftleft(b, bits)).alias("lo"),
        F.least(hi, F.shiftleft(b + 1, bits) - 1).alias("hi"),
    )
    if not smaller:
        return F.when(lo <= hi, F.transform(F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits)), piece))
    first, end = F.shiftright(lo + (1 << bits) - 1, bits), F.shiftright(hi + 1, bits)
    whole = F.transform(F.sequence(first, end - 1), piece)
    below, above = _cut(lo, F.shiftleft(first, bits) - 1, smaller), _cut(F.shiftleft(end, bits), hi, smaller)
    none = F.array().cast("array<struct<bits:int,bucket:bigint,lo:bigint,hi:bigint>>")
    parts = F.concat(F.coalesce(below, none), whole, F.coalesce(above, none))
    return F.when(first < end, parts).when(lo <= hi, _cut(lo, hi, smaller))


def index_pieces(index: DataFrame, group_cols: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """Cut index runs into pieces of mixed size; columns are prefixed ``_ix_`` to stay apart from probe columns."""
    pieces = index.withColumn("_piece", F.explode(_cut(F.col("range_lo"), F.col("range_hi"), PIECE_BITS)))
    return pieces.select(
        *group_cols,
        F.col("_piece.bits").alias("_ix_bits"),
        F.col("_piece.bucket").alias("_ix_bucket"),
        F.col("_piece.lo").alias("_ix_lo"),
        F.col("_piece.hi").alias("_ix_hi"),
        F.col("w").alias("_ix_w"),
        F.col("place").alias("_ix_place"),
        F.col("status").alias("_ix_status"),
    )


def _piece_sizes(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """``_size_<key>, _net, _bits``: the piece size at each /16 network inside a large piece."""
    _, middle, small = PIECE_BITS
    large = pieces.filter(F.col("_ix_bits") > small)
    nets = F.explode(F.sequence(F.shiftright("_ix_lo", middle), F.shiftright("_ix_hi", middle)))
    return large.select(*[F.col(f"_ix_{k}").alias(f"_size_{k}") for k in keys], nets.alias("_net"), F.col("_ix_bits").alias("_bits"))


def match_index(
    probes: DataFrame,
    pieces: DataFrame,
    keys: Sequence[str] = (),
    address: str = "address",
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join every probe row to the index piece holding its address.

    ``keys`` are extra equality keys present on both sides (for example
    ``snapshot_date`` when each probe names its snapshot).  Probe rows are
    kept one for one, repeats included.  A streaming ``probes`` frame is
    joined directly (stream-static), one micro-batch at a time.
    """
    keys = list(keys)
    pieces = pieces.withColumnsRenamed({k: f"_ix_{k}" for k in keys})
    sizes = _piece_sizes(pieces, keys)
    if not keys:
        # At most one narrow row per /16 network, whatever the data size.
        sizes = F.broadcast(sizes)
    elif not probes.isStreaming:
        # As many for each value of the keys, such as a date.
        small_sizes = checked_broadcast(sizes)
        sizes = sizes if small_sizes is None else small_sizes

    def placed(rows: DataFrame) -> DataFrame:
        """``rows`` with the size and number of the piece that their address would lie in."""
        cond = [rows[k] == sizes[f"_size_{k}"] for k in keys] + [F.shiftright(rows[address], PIECE_BITS[1]) == sizes["_net"]]
        rows = rows.join(sizes, cond, "left").drop("_net", *[f"_size_{k}" for k in keys])
        bits = F.coalesce("_bits", F.lit(PIECE_BITS[-1]))
        return rows.withColumn("_bucket", F.call_function("shiftright", F.col(address), bits)).withColumn("_bits", bits)

    small = checked_broadcast(pieces, broadcast_rows)
    if small is not None or probes.isStreaming:
        p, side = placed(probes), small if small is not None else pieces
        out = p.join(side, _meets(p, side, keys, address), "left")
        return out.drop("_bits", "_bucket", "_ix_bits", "_ix_bucket", "_ix_lo", "_ix_hi", *[f"_ix_{k}" for k in keys])
    p, pieces = _sliced(placed(probes), pieces, keys, hot_key_rows)
    out = p.join(pieces, [*_meets(p, pieces, keys, address), p["_slice"] == pieces["_ix_slice"]], "left")
    return out.select(*probes.columns, "_ix_w", "_ix_place", "_ix_status")


def _sliced(probes: DataFrame, pieces: DataFrame, keys: list[str], hot_key_rows: int) -> tuple[DataFrame, DataFrame]:
    """Placed probes and pieces with a further join key, which divides what is too much for one task.

    The probes of a frequent network are dealt over slices, and its pieces (at
    most 256) are repeated for each.  Probes that cannot match are dealt out too.
    """
    network = [*keys, "_bits", "_bucket"]
    hot = hot_keys(probes.select(*network).dropna(), network, hot_key_rows)
    # At most one row per hot_key_rows probes.
    hot = materialize(hot.select(*network, F.ceil(F.col("_rows") / hot_key_rows).alias("_slices")))
    unmatched = F.greatest(*[F.col(c).isNull() for c in network])
    slices = F.when(unmatched, UNMATCHED_SLICES).otherwise(F.coalesce("_slices", F.lit(1)))
    probes = probes.join(F.broadcast(hot), network, "left").withColumn("_slice", F.pmod(F.monotonically_increasing_id(), slices))
    side = [f"_ix_{c.removeprefix('_')}" for c in network]
    pieces = pieces.join(F.broadcast(hot.toDF(*side, "_slices")), side, "left")
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_slices", F.lit(1)) - 1))
    return probes, pieces.withColumn("_ix_slice", each)


def _meets(probes: DataFrame, pieces: DataFrame, keys: list[str], address: str) -> list[Column]:
    """Join condition of placed probes and index pieces."""
    return [probes[k] == pieces[f"_ix_{k}"] for k in keys] + [
        probes["_bits"] == pieces["_ix_bits"],
        probes["_bucket"] == pieces["_ix_bucket"],
        probes[address] >= pieces["_ix_lo"],
        probes[address] <= pieces["_ix_hi"],
    ]


def answer_columns(df: DataFrame, address: str = "address") -> DataFrame:
    """Replace the index columns of a matched frame by the answer columns.

    Adds ``status``, ``block_ord``, the winner's ``network, geoname_id,
    latitude, longitude, accuracy_radius`` (prefixed ``block_``), the four
    names, and the place's extra fields (prefixed ``place_``).
    """
    status = (
        F.when(F.col(address).isNull(), F.lit(INVALID_IP))
        .when(F.col("_ix_status").isNull(), F.lit(NO_BLOCK))
        .otherwise(F.col("_ix_status"))
    )
    df = df.withColumn("status", status)
    names = []
    for c in NAME_COLUMNS:
        names.append(
            F.when(F.col("status") == FOUND, F.col(f"_ix_place.{c}"))
            .when(F.col("status") == NO_LOCATION, F.lit(None).cast("string"))
            .otherwise(F.lit(NOT_FOUND))
            .alias(c)
        )
    return df.select(
        *[c for c in df.columns if not c.startswith("_ix_") and c not in NAME_COLUMNS],
        F.col("_ix_w.ord").alias("block_ord"),
        F.col("_ix_w.network").alias("block_network"),
        F.col("_ix_w.geoname_id").alias("block_geoname_id"),
        F.col("_ix_w.latitude").alias("block_latitude"),
        F.col("_ix_w.longitude").alias("block_longitude"),
        F.col("_ix_w.accuracy_radius").alias("block_accuracy_radius"),
        *names,
        F.col("_ix_place.country_iso_code").alias("place_country_iso_code"),
        F.col("_ix_place.continent_code").alias("place_continent_code"),
        F.col("_ix_place.is_in_european_union").alias("place_is_in_european_union"),
        F.col("_ix_place.ord").alias("place_ord"),
    )


def geolocate(
    probes: DataFrame,
    pieces: DataFrame,
    keys: Sequence[str] = (),
    address: str = "address",
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Probes (with a parsed ``address``) joined to the index, with answer columns."""
    matched = match_index(
        probes, pieces, keys, address, broadcast_rows=broadcast_rows, hot_key_rows=hot_key_rows
    )
    return answer_columns(matched, address)

"""Join helpers that stay safe under skew and never broadcast an unchecked side.

``lookup_join`` joins a large fact side to a dimension that holds at most one
row per key.  The dimension is broadcast only after its rows and bytes have
been checked against limits.  Beyond the limit the join shuffles, and keys that
carry too many fact rows for one task are split off first: their dimension
rows (at most one per hot key, and at most ``total / hot_key_rows`` hot keys)
are broadcast to the hot fact rows, which therefore never shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows and bytes is broadcast.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 << 20
# A key with at least this many fact rows is too much for one task.
HOT_KEY_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame | None:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else None.

    Rows are measured by their length as JSON, which is about what they take in memory.
    """
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return None


def hot_keys(fact: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys holding at least ``hot_key_rows`` fact rows, with their row counts.

    A partial (map-side) aggregation, so even a key holding a third of all
    rows reaches the shuffle as one row per map task.  The result has at most
    ``rows / hot_key_rows`` rows, which bounds every broadcast made from it.
    """
    return fact.groupBy(*keys).count().filter(F.col("count") >= hot_key_rows).withColumnRenamed("count", "_rows")


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim`` (at most one row per key) on equal ``keys``.

    ``how`` is 'left' or 'inner'.
    """
    keys = list(keys)
    small = checked_broadcast(dim, broadcast_rows)
    if small is not None:
        return fact.join(small, keys, how)
    # Rows with a null key never match; keep them off the shuffle, where they
    # would all land in one partition.
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    null_rows = None
    if how == "left":
        fills = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name not in keys]
        null_rows = fact.filter(any_null).select("*", *fills)
    fact = fact.filter(~any_null)
    hot = F.broadcast(hot_keys(fact, keys, hot_key_rows).select(*keys))
    fact_hot = fact.join(hot, keys, "left_semi")
    fact_cold = fact.join(hot, keys, "left_anti")
    dim_hot = F.broadcast(dim.join(hot, keys, "left_semi"))
    joined = fact_hot.join(dim_hot, keys, how).unionByName(fact_cold.join(dim, keys, how))
    if null_rows is not None:
        joined = joined.unionByName(null_rows)
    return joined

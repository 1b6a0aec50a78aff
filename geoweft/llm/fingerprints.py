"""Context-triggered piecewise hashing: fingerprints that survive local edits.

A rolling hash over the last seven bytes decides where a text is cut, so an
edit moves only the cuts around it.  Each chunk gives one character of the
signature.  A fingerprint is ``<k>:<signature at 2^k>:<signature at 2^(k+1)>``
with k chosen so that a text has roughly 64 to 128 chunks; texts of up to
about twice each other's length share a block size and stay comparable.
Repetitive texts have fewer distinct windows and so fewer cuts; they get a
smaller k, until the signature has at least 32 characters.
Signatures are compared by edit distance, so their length is bounded: after
``MOST_CHUNKS`` chunks, the last one takes the rest of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from ..session import ship_package
from .texts import mix64

WINDOW = 7
CHUNKS, MOST_CHUNKS = 64, 512
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_WEIGHTS = mix64(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``WINDOW`` bytes at every position."""
    padded = np.zeros(len(data) + WINDOW - 1, np.uint64)
    padded[WINDOW - 1 :] = data.astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(data), np.uint64)
    for back in range(WINDOW):
        total += padded[WINDOW - 1 - back : len(padded) - back] * _WEIGHTS[back]
    return mix64(total)


def _signature(rolling: np.ndarray, k: int) -> str:
    """One character per chunk, at most ``MOST_CHUNKS``; a chunk ends where the low ``k`` bits of the hash are zero."""
    mask = np.uint64((1 << k) - 1)
    ends = np.flatnonzero((rolling & mask) == 0)
    starts = np.concatenate(([0], ends + 1))
    starts = starts[starts < len(rolling)][:MOST_CHUNKS]
    chunks = np.add.reduceat(mix64(rolling), starts)
    return ALPHABET[(mix64(chunks) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint_text(text: str | None) -> str:
    """The fingerprint of one text; null and empty texts give ``0::``."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return "0::"
    k = max(0, int(len(data) // CHUNKS).bit_length() - 1)
    rolling = _rolling(data)
    coarse, fine = _signature(rolling, k + 1), _signature(rolling, k)
    while k and len(fine) < CHUNKS // 2:
        k, coarse = k - 1, fine
        fine = _signature(rolling, k)
    return f"{k}:{fine}:{coarse}"


@arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(t.as_py()) for t in texts], pa.string())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column."""
    return _fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, else 1 minus the relative edit distance of their signatures.

    Only signatures of the same block size are compared; fingerprints without
    one, or with an empty text on one side, have likeness 0.
    """
    pa_, pb = F.split(a, ":"), F.split(b, ":")
    ka, kb = pa_[0].cast("int"), pb[0].cast("int")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when((F.length(x) == 0) | (F.length(y) == 0), 0.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(a == b, 1.0)
        .when(ka == kb, F.greatest(alike(pa_[1], pb[1]), alike(pa_[2], pb[2])))
        .when(ka == kb + 1, alike(pa_[1], pb[2]))
        .when(kb == ka + 1, alike(pa_[2], pb[1]))
        .otherwise(0.0)
    )


def with_next(df: DataFrame, order: str, text: str, also: list[str]) -> DataFrame:
    """Attach ``next_<column>`` of the following row by the integer column ``order`` for ``text`` and ``also``.

    The last row is followed by the first.  Rows with equal ``order`` follow
    each other by text, and nulls come first.  Rows are ordered within ranges,
    never in one task; the first rows of a range are also sent to the range
    before it.  The driver holds two numbers per range, and their count
    follows the number of shuffle partitions, not the rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    df = df.withColumn("_order", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63))))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx("_order", [i / parts for i in range(1, parts)], 20 * parts).alias("c")).first().c
    bounds = np.array(sorted(set(cuts or [])), np.int64)

    @arrow_udf("int")
    def range_of(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, values.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    heads = df.select("_order", range_of("_order").alias("r")).groupBy("r").agg(F.min("_order").alias("o")).orderBy("r").collect()
    first = np.array([h.o for h in heads], np.int64)
    before = np.array([heads[i - 1].r for i in range(len(heads))], np.int32)

    @arrow_udf("array<int>")
    def ranges(values: pa.Array) -> pa.Array:
        """The row's own range, and the one before if the row may come first in its own."""
        v = values.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, v, "right").astype(np.int32)
        at = np.searchsorted(first, v, "right") - 1
        return pa.array([[o, before[i]] if first[i] == x else [o] for o, i, x in zip(own.tolist(), at, v)], pa.list_(pa.int32()))

    dealt = df.select("*", F.posexplode(ranges("_order")).alias("_guest", "_range"))
    follow = Window.partitionBy("_range").orderBy("_guest", "_order", text)
    dealt = dealt.select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in (text, *also)])
    return dealt.filter(F.col("_guest") == 0).drop("_guest", "_range", "_order")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter is replaced, and compare them.

    The edited text of a document ends with the beginning of the next
    document (by ``doc_id``; see ``with_next``) in place of its own last
    floor(n/4) code points.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, one row per
    input row.  A null text counts as empty, and two empty texts have
    likeness 1.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint("text")), "doc_id", "text", ["fingerprint"])
    n = F.length("text").cast("long")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n - cut).cast("int")), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", n.alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.withColumn("edited_fingerprint", fingerprint("edited"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

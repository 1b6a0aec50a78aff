"""Near-duplicate embeddings: random-hyperplane hashing with exact verification.

Each table hashes a vector to the signs of its products with some random
hyperplanes, so close vectors often share a bucket.  The number of hyperplanes
keeps buckets near ``BUCKET`` vectors at any input size, and the number of
tables follows from it such that a pair right at the threshold is missed with
a probability of ``MISS`` at most.

1. Buckets are compared by the signs alone, large ones in blocks.  A member
   stays in a bucket only if it may be close to another one that it did not
   meet in an earlier table.
2. Vectors are fetched for those members only, and their cosines are verified
   in double precision.  No pair is ever written out: tasks return link counts
   and one joining link per vector.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..operators.ranges import materialize
from ..session import ship_package

THRESHOLD = 0.9
BUCKET = 256
MISS = 0.001
BLOCK = 512
# Signs that are compared before vectors are fetched, and by how many standard
# deviations more than expected of them a close pair may differ.
COMPARED, SLACK = 256, 5


def table_shape(rows: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Hyperplanes per table and the number of tables for so many rows."""
    planes = max(1, round(math.log2(max(rows, 1) / BUCKET))) if rows > BUCKET else 1
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log(1 - meet))


@lru_cache(maxsize=4)
def normals(length: int, count: int) -> np.ndarray:
    """Normal vectors of ``count`` random hyperplanes, one a column; the same in every task."""
    return np.random.default_rng(length).standard_normal((length, count))


def hyperplane_signs(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """On which side of each hyperplane every vector (row) lies, in packed bits."""
    return np.packbits(vectors @ normals(vectors.shape[1], max(planes * tables, COMPARED)) > 0, axis=1)


def bucket_keys(signs: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of every row of signs in each of the first ``tables`` tables."""
    bits = np.unpackbits(signs, axis=1, count=planes * tables).reshape(len(signs), tables, planes)
    return bits @ (1 << np.arange(planes, dtype=np.int64))


def maybe_close(signs: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs differ in so few signs that their cosine may reach the threshold."""
    sides = np.unpackbits(signs, axis=1, count=COMPARED).astype(np.float32) * 2 - 1
    share = math.acos(threshold) / math.pi
    differ = COMPARED * share + SLACK * math.sqrt(COMPARED * share * (1 - share))
    return sides @ sides.T >= COMPARED - 2 * differ


def close(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of vectors have a cosine of at least ``threshold``."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit @ unit.T >= threshold


def new_pairs(near: np.ndarray, blocks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the ``near`` pairs that share no earlier bucket (``keys``, one column per earlier table).

    If there are two ``blocks``, only pairs across them count.
    """
    a, b = np.nonzero(near)
    fresh = blocks[a] != blocks[b] if blocks.min() != blocks.max() else a != b
    a, b = a[fresh], b[fresh]
    for earlier in keys.T:
        fresh = earlier[a] != earlier[b]
        a, b = a[fresh], b[fresh]
    return a, b


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` members that links join each one to."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        if (lower == root).all():
            return root
        root = lower


def embedding_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links, component_id and kept, one row per row of ``vectors`` (vec_id, embedding).

    n_links counts the other rows with cosine >= ``threshold``, equal vectors
    included; component_id is the smallest vec_id reachable over links.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths.  Rows that repeat
    a vec_id count one by one.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    planes, tables = table_shape(vectors.count(), threshold)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, data = [], []
            for v in batch.column(1):
                v = np.array(v.as_py() or [], np.float64)  # null components become NaN
                fits = len(v) and np.isfinite(v).all() and v.any()
                data.append((v + 0.0).tobytes() if fits else None)
                digests.append(hashlib.blake2b(data[-1], digest_size=16).digest() if fits else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(data, pa.binary())], ["vec_id", "class", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(name, "vec_id long, class binary, vector binary")
    rows = materialize(rows)
    classes = rows.filter(F.col("class").isNotNull()).groupBy("class").agg(F.min("vector").alias("vector"), F.count("*").alias("weight"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [hyperplane_signs(np.frombuffer(v)[None, :], planes, tables) for v in batch.column(1).to_pylist()]
            keys = [bucket_keys(s, planes, tables)[0] for s in signs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["class", "vector", "weight", "signs", "bucket"])

    keyed = materialize(classes.mapInArrow(hashed, "class binary, vector binary, weight long, signs binary, bucket array<long>"))
    place = ["table", "bucket", "length"]
    dealt = keyed.select("class", "signs", F.length("vector").alias("length"), F.posexplode("bucket").alias("table", "bucket"))
    sizes = dealt.groupBy(*place).agg(F.count("*").alias("n")).filter(F.col("n") > 1).select(*place, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(sizes, place).withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place += ["lo", "hi"]
    dealt = dealt.withColumns({"lo": F.least("block", "_other"), "hi": F.greatest("block", "_other")}).select("class", "signs", "block", *place)

    def pairs(group: pa.Table, near: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return new_pairs(near, group["block"].to_numpy(), bucket_keys(signs, planes, group["table"][0].as_py()))

    def sides(group: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(group["signs"].to_pylist()), np.uint8).reshape(group.num_rows, -1)

    def choose(group: pa.Table) -> pa.Table:
        signs = sides(group)
        return group.select(["class", "block", *place]).take(np.unique(pairs(group, maybe_close(signs, threshold), signs)[0]))

    def compare(group: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(group["vector"].to_pylist())).reshape(group.num_rows, -1)
        a, b = pairs(group, close(data, threshold), sides(group))
        counts = np.bincount(a, group["weight"].to_numpy()[b], len(data)).astype(np.int64)
        used, root = np.flatnonzero(counts), smallest_linked(a, b, len(data))
        names = group["class"]
        return pa.table({"class": names.take(used), "links": counts[used], "joined": names.take(root[used])})

    chosen = dealt.groupBy(*place).applyInArrow(choose, "class binary, block int, table int, bucket long, length int, lo int, hi int")
    chosen = materialize(chosen).join(keyed.select("class", "vector", "weight", "signs"), "class")
    found = materialize(chosen.groupBy(*place).applyInArrow(compare, "class binary, links long, joined binary"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    labels = component_labels(found, "class", "joined").select(F.col("node").alias("class"), F.col("component_id").alias("_label"))
    known = classes.select("class", "weight").join(links, "class", "left").join(labels, "class", "left")
    known = known.select("class", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("_label", "class").alias("_group"))
    members = materialize(rows.select("vec_id", "class").join(known, "class", "left"))
    smallest = members.filter(F.col("n_links") > 0).groupBy("_group").agg(F.min("vec_id").alias("_least"))
    component = F.when(F.col("n_links") > 0, F.col("_least")).otherwise(F.col("vec_id"))
    joined = members.join(smallest, "_group", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("vec_id").isNull()))

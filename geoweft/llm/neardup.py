"""Near-duplicate documents from SetSketch registers.

A document is the set of its five-word shingles.  Its sketch has registers
that hold truncated minima on an exponential scale: register i is
``floor(1 - log_b(x_i))`` for the smallest value x_i that hash i gives to any
shingle.  Sketches of parts merge by the larger register, and two documents
agree in a register about as often as their sets overlap.

1. Documents with equal sets form one class, so exact copies cost one sketch.
2. Bands of registers are compared for equality.  Each class that shares a band
   is compared with the smallest class of that band by their sketches alone: the
   joint likelihood estimate tells whether the pair may reach the threshold.
   Only classes that may not are compared with the others of the band.  Pairs
   that may reach it form candidate groups, so pages that merely share a
   template stay apart.
3. Within a group, such pairs are verified on the full sets.  Large groups are compared in
   blocks, spread over tasks; only links that join something are returned.
4. Connected components of the verified links are the duplicate groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..operators.ranges import materialize
from ..session import ship_package
from .texts import map_texts, mix64, unused_name, word_hashes

SHINGLE_WORDS = 5
BASE = 1.001
BANDS, BAND_REGISTERS = 30, 6
REGISTERS = BANDS * BAND_REGISTERS
# Classes compared with each other in one task, by their texts and by their sketches.
BLOCK, SKETCH_BLOCK = 512, 4096
# Pairs estimated below the threshold by more than so many standard errors are not verified.
ERRORS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HASHES = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles; all words as one if there are fewer."""
    words, _ = word_hashes(_LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)])
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ words[i : len(words) - size + 1 + i]) * np.uint64(0x2545F4914F6CDD1D) + np.uint64(i + 1)
    return np.unique(mix64(total))


def set_digest(shingles: np.ndarray) -> bytes | None:
    """128 bits that tell sets apart; None for an empty one."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(), mix64(shingles + np.uint64(1)).sum()], np.uint64).tobytes()


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[at : at + 2048, None] * _HASHES).min(0), out=lowest)
    value = -np.log1p(-np.clip((lowest.astype(np.float64) + 0.5) / 2.0**64, 1e-300, 1 - 1e-16))
    return np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, 65535).astype("<u2")


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketches ``a`` and ``b`` (one pair per row) and their set sizes.

    The likelihood is that of how many registers are larger in a, larger in b
    and equal; its derivative is monotone, so bisection finds the maximum.
    """
    above, below = (a > b).sum(-1), (a < b).sum(-1)
    equal = a.shape[-1] - above - below
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    scale = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = np.maximum(1 - np.maximum(x, 1e-12) * scale, 1e-12)
        return -np.log(rest) / math.log(BASE), scale / rest / math.log(BASE)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        j = (low + high) / 2
        (p, dp), (q, dq) = chance(u - v * j), chance(v - u * j)
        same = np.maximum(1 - p - q, 1e-12)
        rising = -above * v * dp / p - below * u * dq / q + equal * (v * dp + u * dq) / same > 0
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return (low + high) / 2


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the similarity of each pair of sketches may be ``percent`` or more."""
    margin = ERRORS * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    may = (np.minimum(size_a, size_b) * 100 >= np.maximum(size_a, size_b) * percent) & ((a == b).mean(1) >= percent / 100 - 1.5 * margin)
    may[may] = estimate_jaccard(a[may], b[may], size_a[may], size_b[may]) >= percent / 100 - margin
    return may


def likely_partners(i: int, others: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose similarity to ``i`` may reach ``percent``."""
    a = sketches[others]
    return others[may_reach(a, np.broadcast_to(sketches[i], a.shape), sizes[others], np.full(len(others), sizes[i]), percent)]


def find_likely(sketches: np.ndarray, sizes: np.ndarray, open_: np.ndarray, blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that may reach ``percent``, enough of them to join all that such pairs connect.

    Classes that are not ``open_`` are known to be joined already.  If there
    are two ``blocks``, only pairs across them are compared.
    """
    across = bool(blocks.min() != blocks.max())
    root = np.where(open_, np.arange(1, len(sizes) + 1), 0)
    links = []
    for i in range(len(sizes) - 1):
        later = np.arange(i + 1, len(sizes))
        later = later[(root[later] != root[i]) & ((blocks[later] != blocks[i]) | (not across))]
        for j in likely_partners(i, later, sketches, sizes, percent).tolist():
            if root[j] != root[i]:
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def find_links(sets: list[np.ndarray], sketches: np.ndarray, blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs with ``100 * intersection >= percent * union``, enough of them to join all that such pairs connect.

    If there are two ``blocks``, only pairs across them are compared.  A pair
    that other links already join is not verified.
    """
    n, across = len(sets), bool(blocks.min() != blocks.max())
    sizes = np.array([len(s) for s in sets], float)
    root = np.arange(n)
    links = []
    for i in range(n - 1):
        later = np.arange(i + 1, n)
        later = later[(root[later] != root[i]) & ((blocks[later] != blocks[i]) | (not across))]
        for j in likely_partners(i, later, sketches, sizes, percent).tolist():
            if root[j] == root[i]:
                continue
            union = len(np.union1d(sets[i], sets[j]))
            if 100 * (len(sets[i]) + len(sets[j]) - union) >= percent * union:
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def duplicate_groups(docs: DataFrame, percent: int = 85, block: int = BLOCK, sketch_block: int = SKETCH_BLOCK) -> DataFrame:
    """doc_id, n_shingles, component_id, kept, row and stays, one row per row of ``docs``.

    component_id is the smallest doc_id reachable over links of at least
    ``percent`` per cent similarity, and kept marks that document.  Texts
    without a word have no shingle and are linked with nothing.  Rows that
    repeat a doc_id are compared by their own text.  A null doc_id is never
    the smallest; a group of such rows has a null component_id and kept is
    true for texts without a doc_id, which nothing else stands for.  ``row`` is
    the hash of doc_id and text, which tells the rows of a doc_id apart.
    ``stays`` marks one ``row`` of each group: that of the smallest doc_id and,
    among its rows, the smallest hash.
    """
    docs = docs.select("text", "doc_id", F.xxhash64("doc_id", "text").alias("row"))

    def sketch(part: pa.RecordBatch) -> dict:
        sets = [shingle_set(t) for t in part.column(0).to_pylist()]
        return {
            "doc_id": part.column(1),
            "row": part.column(2),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "class": pa.array(map(set_digest, sets), pa.binary()),
            "sketch": pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        }

    schema = "doc_id long, row long, n_shingles long, class binary, sketch binary"
    rows = materialize(map_texts(docs, sketch, schema))
    links = _links(docs, rows, percent, block, sketch_block)
    labels = component_labels(links, "a", "b").select(F.col("node").alias("class"), F.col("component_id").alias("_group"))
    members = rows.select("doc_id", "row", "n_shingles", "class").join(labels, "class", "left").withColumn("_group", F.coalesce("_group", "class"))
    members = materialize(members)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    smallest = members.filter(F.col("_group").isNotNull()).groupBy("_group").agg(first.alias("_first"), F.count("*").alias("_n"))
    shared = smallest.filter(F.col("_n") > 1).select("_group", F.col("_first.doc_id").alias("component_id"), F.col("_first.row").alias("_row"), F.lit(True).alias("_shared"))
    joined = members.join(shared, "_group", "left")
    component = F.when(F.col("_shared"), F.col("component_id")).otherwise(F.col("doc_id"))
    kept = F.coalesce(F.col("doc_id") == component, F.col("doc_id").isNull())
    stays = F.coalesce(F.col("row") == F.col("_row"), F.lit(True))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "row", stays.alias("stays"))


def drop_near_duplicates(docs: DataFrame, percent: int) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, that of the smallest doc_id; null ids come last.

    Rows equal in doc_id and text count as one document, also without a word.
    """
    groups = duplicate_groups(docs, percent)
    key = unused_name(docs, "row")
    marks = groups.groupBy(F.col("row").alias(key)).agg(F.min("stays").alias("_stays"), F.count("*").alias("_n"))
    marks = materialize(marks.filter(~F.col("_stays") | (F.col("_n") > 1)).select(key, "_stays"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    single = keyed.join(marks, key, "left_anti")
    # Only rows that were delivered more than once are compared by their text.
    repeated = keyed.join(marks.filter("_stays"), key, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated).select(*docs.columns)


def _in_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """``members`` once per comparison: each lies in one ``block`` of its group and meets every block (``lo``, ``hi``) once."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("_blocks")).cast("int")
    placed = members.join(sizes, group).withColumn("block", own)
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return placed.withColumn("lo", F.least("block", "_other")).withColumn("hi", F.greatest("block", "_other")).drop("_blocks", "_other")


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _pairs(table: pa.Table, found: list[tuple[int, int]]) -> pa.Table:
    names = table["class"].to_pylist()
    return pa.table({"a": pa.array([names[i] for i, _ in found], pa.binary()), "b": pa.array([names[j] for _, j in found], pa.binary())})


def _likely_links(classes: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between classes that may reach ``percent`` by their sketches (``a``, ``b``), enough to join all such pairs."""
    width = 2 * BAND_REGISTERS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * width + 1, F.lit(width)))))
    banded = materialize(classes.select("class", band.alias("band")))
    first = banded.groupBy("band").agg(F.min("class").alias("first"), F.count("*").alias("n")).filter(F.col("n") > 1).drop("n")
    banded = materialize(banded.join(first, "band"))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _sketches(batch.column("sketch")), _sketches(batch.column("first_sketch"))
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("n", "first_n")]
            likely = pa.array(may_reach(a, b, *sizes, percent), pa.bool_())
            yield pa.RecordBatch.from_pydict({"class": batch.column("class"), "first": batch.column("first"), "likely": likely})

    pairs = banded.filter(F.col("class") != F.col("first")).select("class", "first").distinct()
    starts = classes.select(F.col("class").alias("first"), F.col("sketch").alias("first_sketch"), F.col("n").alias("first_n"))
    pairs = pairs.join(classes.select("class", "sketch", "n"), "class").join(starts, "first")
    pairs = materialize(pairs.mapInArrow(estimate, "class binary, first binary, likely boolean"))
    # Bands with a class that does not belong to the first one: compare that class with all others.
    marked = banded.join(pairs, ["class", "first"], "left").withColumn("open", ~F.coalesce("likely", F.lit(True)))
    unsettled = marked.filter("open").groupBy("band").agg(F.count("*").alias("_open"))
    members = marked.join(unsettled, "band").select("class", "band", "open").join(classes.select("class", "sketch", "n"), "class")

    def compare(table: pa.Table) -> pa.Table:
        sizes, open_ = table["n"].to_numpy().astype(float), table["open"].to_numpy()
        return _pairs(table, find_likely(_sketches(table["sketch"]), sizes, open_, table["block"].to_numpy(), percent))

    others = _in_blocks(members, "band", block).groupBy("band", "lo", "hi").applyInArrow(compare, "a binary, b binary")
    return pairs.filter("likely").select(F.col("class").alias("a"), F.col("first").alias("b")).union(others)


def _links(docs: DataFrame, rows: DataFrame, percent: int, block: int, sketch_block: int) -> DataFrame:
    """Verified links between classes (``a``, ``b``)."""
    ship_package(docs.sparkSession)
    classes = rows.filter(F.col("class").isNotNull()).groupBy("class")
    classes = classes.agg(F.min("sketch").alias("sketch"), F.min("row").alias("row"), F.min("n_shingles").alias("n"))
    likely = _likely_links(classes, percent, sketch_block)
    groups = component_labels(likely, "a", "b").select(F.col("node").alias("class"), F.col("component_id").alias("group"))
    met = _in_blocks(groups, "group", block).join(classes.select("class", "sketch", "row"), "class").join(docs.select("row", "text"), "row")

    def compare(table: pa.Table) -> pa.Table:
        sets = [shingle_set(t) for t in table["text"].to_pylist()]
        return _pairs(table, find_links(sets, _sketches(table["sketch"]), table["block"].to_numpy(), percent))

    return met.select("class", "sketch", "text", "block", "group", "lo", "hi").groupBy("group", "lo", "hi").applyInArrow(compare, "a binary, b binary")

"""Removal of repeated passages: runs of lines that occurred before in the corpus.

Lines get integer ranks, and prefix doubling turns them into the suffix order
of the whole corpus: the rank of the 2^(k+1) lines from a place on comes from
the ranks of its two halves.  As a rank counts the places that sort before
it, ordering the second halves within each first half is enough and no global
sort is needed.  Places whose run is unique leave the doubling at once.

Two runs of the same length are equal if the ranks at their beginning and,
overlapping, at their end are equal.  That gives the intervals of the suffix
order whose common prefix holds at least ``min_words`` words.  The first run
of an interval stays and the others are deleted; the shortest such runs
starting or ending at every line together cover each maximal repeated run.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..operators.ranges import materialize
from .texts import map_texts, unused_name

MIN_WORDS = 50
# Ranks are counted within so many equal ranges of hash values or of earlier ranks.
RANGES = 1 << 12


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line: its hash and the number of lines, up to or from it, that hold ``min_words`` words."""

    def convert(part: pa.RecordBatch) -> dict:
        columns: dict[str, list] = {"doc_id": [], "key": [], "line": [], "hash": [], "ahead": [], "back": []}
        for text, doc_id, key in zip(*(c.to_pylist() for c in part.columns)):
            lines = [x.strip() for x in (text or "").split("\n")]
            n = len(lines)
            words = np.concatenate(([0], np.cumsum([len(x.split()) for x in lines])))
            ahead = np.searchsorted(words, words[:-1] + min_words) - np.arange(n)
            back = np.arange(1, n + 1) - (np.searchsorted(words, words[1:] - min_words, "right") - 1)
            columns["doc_id"] += [doc_id] * n
            columns["key"] += [key] * n
            columns["line"] += range(n)
            columns["hash"] += [hashlib.blake2b(x.encode("utf-8", "surrogatepass"), digest_size=16).digest() for x in lines]
            columns["ahead"].append(np.where(words[:-1] + min_words <= words[-1], ahead, 0))
            columns["back"].append(np.where(words[1:] >= min_words, back, 0))
        kinds = {"doc_id": pa.int64(), "key": pa.int64(), "line": pa.int32(), "hash": pa.binary()}
        return {c: pa.array(columns[c], k) for c, k in kinds.items()} | {c: np.concatenate(columns[c]).astype(np.int32) for c in ("ahead", "back")}

    return map_texts(docs, convert, "doc_id long, key long, line int, hash binary, ahead int, back int")


def _before(window: WindowSpec) -> Column:
    """The sum of ``n`` over the earlier rows of a window."""
    return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Each distinct repeated line with its rank: the number of places whose line has a smaller hash."""
    counts = lines.groupBy("hash").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    part = F.conv(F.substring(F.hex("hash"), 1, 3), 16, 10).cast("int")
    counts = materialize(counts.withColumn("part", part))
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))  # RANGES rows at most
    parts = parts.select("part", _before(Window.orderBy("part")).alias("base"))
    counts = counts.select("hash", "part", _before(Window.partitionBy("part").orderBy("hash")).alias("own"))
    return counts.join(F.broadcast(parts), "part").select("hash", (F.col("base") + F.col("own")).alias("rank"))


def _pair_ranks(counts: DataFrame, places: int) -> DataFrame:
    """``counts`` (rank, second, n) with ``new``, the rank of each pair; ranks are at most ``places``.

    One first half, such as an empty line, can precede most other lines, so
    its second halves are counted in ranges whose totals are summed apart.
    """
    counts = materialize(counts.withColumn("part", F.floor(F.col("second") / (places // RANGES + 1)).cast("int")))
    parts = counts.groupBy("rank", "part").agg(F.sum("n").alias("n"))  # RANGES rows per rank at most
    parts = parts.select("rank", "part", _before(Window.partitionBy("rank").orderBy("part")).alias("base")).filter(F.col("base") > 0)
    counts = counts.select("rank", "second", "n", "part", _before(Window.partitionBy("rank", "part").orderBy("second")).alias("own"))
    new = F.col("rank") + F.coalesce("base", F.lit(0)) + F.col("own")
    return counts.filter(F.col("n") > 1).join(parts, ["rank", "part"], "left").select("rank", "second", "n", new.alias("new"))


def _double(ranks: DataFrame, step: int, places: int) -> DataFrame:
    """Ranks of runs of ``2 * step`` lines from the ranks of runs of ``step``; unique runs are left out."""
    second = ranks.select("key", (F.col("line") - step).alias("line"), F.col("rank").alias("second"))
    pairs = materialize(ranks.join(second, ["key", "line"]))
    counts = pairs.groupBy("rank", "second").agg(F.count("*").alias("n"))
    named = _pair_ranks(counts, places)
    return materialize(pairs.join(named.drop("n"), ["rank", "second"]).select("doc_id", "key", "line", F.col("new").alias("rank")))


def _later_copies(runs: DataFrame, ranks: DataFrame, length: int) -> DataFrame:
    """``runs`` (key, start, lines) of ``length`` to ``2 * length - 1`` lines that occur earlier in the corpus."""
    head = ranks.select("doc_id", "key", F.col("line").alias("start"), F.col("rank").alias("head"))
    tail = ranks.select("key", F.col("line").alias("last"), F.col("rank").alias("tail"))
    named = runs.join(head, ["key", "start"]).withColumn("last", F.col("start") + F.col("lines") - length).join(tail, ["key", "last"])
    named = materialize(named.select("lines", "head", "tail", "key", "start", F.struct("doc_id", "key", "start").alias("place")))
    first = named.groupBy("lines", "head", "tail").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter(F.col("n") > 1)
    return named.join(first, ["lines", "head", "tail"]).filter(F.col("place") > F.col("first")).select("key", "start", "lines")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, start, lines``: runs of lines with ``min_words`` words or more that occur earlier in the corpus.

    ``docs`` has text, doc_id and key.  Places are ordered by doc_id, key and
    line; runs may overlap and repeat within a document.
    """
    lines = materialize(_lines(docs, min_words))
    ranks = lines.join(_first_ranks(lines), "hash").select("doc_id", "key", "line", "rank", "ahead", "back").dropDuplicates(["key", "line"])
    ranks = materialize(ranks)
    runs = ranks.select("key", F.col("line").alias("start"), F.col("ahead").alias("lines"))
    runs = runs.union(ranks.select("key", F.col("line") - F.col("back") + 1, "back")).filter(F.col("lines") > 0).distinct()
    runs = materialize(runs)
    longest = runs.agg(F.max("lines").alias("n")).first().n or 0
    places = ranks.agg(F.max("rank").alias("n")).first().n or 0
    found = runs.limit(0)
    step = 1
    while step <= longest:
        current = runs.filter((F.col("lines") >= step) & (F.col("lines") < 2 * step))
        found = found.union(_later_copies(current, ranks, step))
        step *= 2
        if step <= longest:
            ranks = _double(ranks, step // 2, places)
    return found


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs``, the text without later copies of repeated runs, ``removed_lines`` and ``removed_share``.

    Lines are compared without surrounding white space.  The first copy, by
    doc_id, stays; nulls come first.  A null text stays null.  Rows equal in
    doc_id and text count as one document.  removed_share is the part of the
    text's characters that went.  Columns of these two names are replaced.
    """
    docs = docs.drop("removed_lines", "removed_share")
    key, starts, lines = (unused_name(docs, c) for c in ("key", "starts", "lines"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    runs = repeated_runs(keyed.select("text", "doc_id", F.col(key).alias("key")), min_words)
    marks = runs.groupBy(F.col("key").alias(key)).agg(F.collect_set(F.struct("start", "lines")).alias("_runs"))
    marks = marks.select(key, F.col("_runs.start").alias(starts), F.col("_runs.lines").alias(lines))
    rest = [c for c in docs.columns if c != "text"]
    joined = keyed.join(marks, key, "left").select("text", starts, lines, *rest)

    def convert(part: pa.RecordBatch) -> dict:
        texts, removed, shares = part.column(0).to_pylist(), [], []
        for i, (starts, lengths) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
            if not starts:
                removed.append(0)
                shares.append(0.0)
                continue
            lines = texts[i].split("\n")
            change = np.zeros(len(lines) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, np.add(starts, lengths), -1)
            stays = np.cumsum(change)[:-1] == 0
            left = "\n".join([x for x, s in zip(lines, stays) if s])
            shares.append(1 - len(left) / max(len(texts[i]), 1))
            texts[i] = left
            removed.append(int((~stays).sum()))
        columns = {"text": pa.array(texts, pa.string())} | dict(zip(part.schema.names[3:], part.columns[3:]))
        return columns | {"removed_lines": pa.array(removed, pa.int64()), "removed_share": pa.array(shares, pa.float64())}

    schema = docs.select("text", *rest).schema.add("removed_lines", "long").add("removed_share", "double")
    return map_texts(joined, convert, schema).select(*docs.columns, "removed_lines", "removed_share")

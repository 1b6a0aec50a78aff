"""Spelling variants: words one edit apart, found by walking a trie of all words level by level.

The trie is a table of edges: a node, a letter that leads on from it and the
letters that may follow.  A frontier of states (word, letters read, node)
joins the edges of one level after the other.  On its own path, a word may
take another letter than its own or skip one, which is its edit; from there on
only its own letters lead further, and where it ends together with another
word, the two are neighbours.

One edit leaves one half of a word whole.  So every word is walked twice: from
the end of its first half on, and backwards from the start of its last half in
a trie of reversed words.  Both walks start deep in the trie, where few
letters follow.  Added letters need no step, because the longer word finds the
shorter one by skipping a letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from ..operators.ranges import materialize
from ..session import ship_package, work_folder
from .texts import mix64

MIN_LETTERS, MIN_COUNT = 6, 5
# A word's form is a neighbour at least this many times as frequent.
FORM_RATIO = 5
# One run of letters in so many loses a letter before words are counted.
DAMAGE = 199
# Longer words are compared by hashes instead: each letter would add a level to the trie.
TRIE_LETTERS = 40

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _part(text: str, start: Column | int, length: Column | int) -> Column:
    """``length`` letters of a column from ``start`` (from 1) on."""
    return F.substring(text, *(x if isinstance(x, Column) else F.lit(x) for x in (start, length)))


def word_counts(docs: DataFrame, damage: int = DAMAGE, letters: int = MIN_LETTERS, least: int = MIN_COUNT) -> DataFrame:
    """``word, n``: lower-case runs of Latin letters and how often they occur, if long and frequent enough.

    A run whose checksum with its document's id divides by ``damage`` loses a
    letter first, so every corpus holds misspelt words whose right form is known.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0)))
    # Accented letters keep their case; most runs have none and take the quicker function.
    plain = F.octet_length("run") == F.length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", _UPPER, _LOWER))
    runs = docs.select("doc_id", runs.alias("run")).select("doc_id", lower.alias("run"))
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run")
    marked = runs.select("run", F.crc32(F.encode(name, "UTF-8")).alias("mark"))
    at = (F.col("mark") % F.length("run")).cast("int")
    shorter = F.concat(_part("run", 1, at), _part("run", at + 2, F.length("run")))
    words = marked.select(F.when(F.col("mark") % damage == 0, shorter).otherwise(F.col("run")).alias("word"))
    return words.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def trie_neighbours(words: DataFrame) -> DataFrame:
    """``word, near`` for words one edit apart; a pair may repeat, and longer words name shorter ones only."""
    spark = words.sparkSession
    m = F.length("word")
    forward = F.struct(F.concat(F.lit(">"), "word", F.lit("$")).alias("text"), F.floor(m / 2).alias("half"))
    backward = F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit("$")).alias("text"), F.ceil(m / 2).alias("half"))
    # The mark of the direction counts as a letter read, and $ ends every word.
    texts = words.select(F.explode(F.array(forward, backward)).alias("w")).select("w.text", (F.col("w.half") + 1).cast("int").alias("half"))
    texts = materialize(texts)
    depth, end = texts.agg(F.min("half"), F.max(F.length("text"))).first()
    found = texts.select(F.col("text").alias("word"), F.col("text").alias("near")).limit(0)
    if end is None:
        return found

    # A node is named by the letters that lead to it.
    places = texts.select("text", F.explode(F.sequence("half", F.length("text") - 1)).alias("depth"))
    node, letter, ahead = _part("text", 1, F.col("depth")), _part("text", F.col("depth") + 1, 1), _part("text", F.col("depth") + 2, 1)
    edges = places.groupBy("depth", node.alias("node"), letter.alias("letter")).agg(F.collect_set(ahead).alias("ahead"))
    folder = work_folder(spark, "spelling-trie")
    edges.sortWithinPartitions("depth").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    def state(use: Column, read: Column) -> Column:
        return F.when(use, F.struct("text", read.alias("read"), F.concat("node", "letter").alias("node"), F.lit(True).alias("edited")))

    frontier = None
    while depth < end:
        own_path = texts.filter((F.col("half") <= depth) & (F.length("text") > depth + 1))
        states = own_path.select("text", F.lit(depth).alias("read"), _part("text", 1, depth).alias("node"), F.lit(False).alias("edited"))
        if frontier is not None:
            states = states.union(frontier)
        met = states.join(edges.filter(F.col("depth") == depth).drop("depth"), "node")
        own, second, third = (_part("text", F.col("read") + i, 1) for i in (1, 2, 3))
        letter, edited = F.col("letter"), F.col("edited")
        follow = state(edited & (letter == own), F.col("read") + 1)
        replace = state(~edited & (letter != own) & (letter != "$") & F.array_contains("ahead", second), F.col("read") + 1)
        skip = state(~edited & (own != second) & (letter == second) & ((letter == "$") | F.array_contains("ahead", third)), F.col("read") + 2)
        # A letter skipped before an equal one gives the same word as the later one.
        frontier = materialize(met.select(F.inline(F.filter(F.array(follow, replace, skip), lambda s: s.isNotNull()))))
        done = F.col("node").endswith("$")
        found = found.union(frontier.filter(done).select("text", "node"))
        frontier = frontier.filter(~done)
        depth += 1

    def word(text: str) -> Column:
        letters = _part(text, 2, F.length(text) - 2)
        return F.when(F.col(text).startswith("<"), F.reverse(letters)).otherwise(letters)

    return found.select(word("word").alias("word"), word("near").alias("near"))


def shortened_hashes(word: str) -> np.ndarray:
    """A hash of the word, and of the word without each of its letters."""
    letters = mix64(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(letters) - 1, _BASE, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(letters * powers))
    return mix64(np.append(sums[-1], sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE)).view(np.int64)


@arrow_udf(ArrayType(LongType()))
def _shortened(words: pa.Array) -> pa.Array:
    return pa.array([shortened_hashes(w) for w in words.to_pylist()], pa.list_(pa.int64()))


def long_neighbours(words: DataFrame, longer_than: int) -> DataFrame:
    """``word, near`` like ``trie_neighbours`` for words of more than ``longer_than`` letters, and shorter words near them.

    Words that are equal without their i-th letter share a hash; there are at
    most as many of them as letters.
    """
    ship_package(words.sparkSession)
    words = words.filter(F.length("word") >= longer_than).select("word", F.posexplode(_shortened("word")).alias("at", "hash"))
    words = materialize(words)
    without = words.filter((F.col("at") > 0) & (F.length("word") > longer_than))
    other = words.select(F.col("word").alias("near"), F.col("at").alias("_at"), "hash")
    pairs = without.join(other, "hash").filter((F.col("_at") == 0) | (F.col("_at") == F.col("at")))
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(words: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """``word, near``: all pairs of ``words`` that differ by one inserted, deleted or replaced letter, both ways."""
    pairs = trie_neighbours(words.filter(F.length("word") <= trie_letters)).union(long_neighbours(words, trie_letters))
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(docs: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """Group the spelling variants of all words of ``docs`` (doc_id, text).

    Returns word, form, root, n, n_near and form_n, one row per frequent word:
    form is its most frequent neighbour (the first in code-point order among
    equals) if that occurs ``FORM_RATIO`` times as often, root is where forms
    lead to in the end, or the word itself.  Null and empty texts have no
    words, repeated rows count again, and a null doc_id counts as an empty
    one.  Other columns are ignored.
    """
    counts = materialize(word_counts(docs))
    near = neighbours(counts.select("word"), trie_letters).join(counts.withColumnRenamed("word", "near"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    found = counts.join(best, "word", "left")
    clear = -F.col("best.less") >= FORM_RATIO * F.col("n")
    form, form_n = F.when(clear, F.col("best.near")), F.when(clear, -F.col("best.less"))
    found = materialize(found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")))
    roots = found.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Counts grow along forms, which bounds the steps; each join doubles those taken.
    highest = counts.agg(F.max("n")).first()[0] or 0
    steps = 1
    while MIN_COUNT * FORM_RATIO ** (steps + 1) <= highest:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = materialize(roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")))
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long"), "form_n")

"""Alignment of two tokenizers by products of sparse incidence matrices.

Both tokenizers cut the same bytes.  With a row per token and a column per
byte, the product of one incidence matrix with the other's transpose links the
tokens that overlap.  Where such links share no token with the link before,
both tokenizers end a token: these places cut a text into groups.  A second
product, of the (token id by group) matrix with the (group by token id) one,
links all ids that share a group and counts how often they do.

1. Every text is encoded and aligned once; its linked id pairs are stored.
2. Each task counts the pairs of its texts before the counts meet in a shuffle.
3. Texts look up their pairs among the most frequent ones, a table of bounded
   size.  Pairs that it leaves out are joined with the full counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranges import materialize
from ..session import ship_package, work_folder
from .bpe import byte_symbols
from .texts import map_texts

# Pairs whose counts every task holds, the most frequent ones (12 bytes each).
COMMON_PAIRS = 1 << 20
# Bytes of text aligned at once, and products that a block of matrix rows may expand to.
SLICE_BYTES = 1 << 20
BLOCK_PRODUCTS = 1 << 22
# Pairs counted together before they leave a task.
COUNTED_PAIRS = 1 << 23
# Ids of either tokenizer fit in this many bits.
ID_BITS = 16

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Csr:
    """A sparse matrix by rows: row i has ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where parts of the given sizes start, and at last where they end."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def product(a: Csr, b: Csr, block: int = BLOCK_PRODUCTS) -> Csr:
    """``a`` times ``b`` by Gustavson's row products: row i is the sum of those rows of ``b`` that row i of ``a`` names.

    Rows are multiplied in blocks of about ``block`` products.
    """
    sizes = np.diff(b.starts)[a.columns]
    done = starts_of(sizes)[a.starts]
    counts, columns, values = [], [], []
    row = 0
    while row < len(a.starts) - 1:
        end = max(row + 1, int(np.searchsorted(done, done[row] + block, "right")) - 1)
        part = slice(a.starts[row], a.starts[end])
        n = sizes[part]
        at = np.arange(done[end] - done[row]) + np.repeat(b.starts[a.columns[part]] - starts_of(n)[:-1], n)
        rows = np.repeat(np.arange(end - row), np.diff(done[row : end + 1]))
        key = rows << 32 | b.columns[at]
        value = np.repeat(a.values[part], n) * b.values[at]
        if (np.diff(key) < 0).any():
            order = np.argsort(key, kind="stable")
            key, value = key[order], value[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        counts.append(np.bincount(key[first] >> 32, minlength=end - row))
        columns.append(key[first] & 0xFFFFFFFF)
        values.append(np.add.reduceat(value, first) if len(first) else value)
        row = end
    empty = [np.zeros(0, np.int64)]
    return Csr(starts_of(np.concatenate(counts or empty)), np.concatenate(columns or empty), np.concatenate(values or empty))


def token_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two sequences that cut the same bytes into tokens of these sizes."""
    n = int(a_sizes.sum())
    tokens_by_bytes = Csr(starts_of(a_sizes), np.arange(n), np.ones(n, np.int32))
    bytes_by_tokens = Csr(np.arange(n + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), np.ones(n, np.int32))
    links = product(tokens_by_bytes, bytes_by_tokens)
    left, right = np.repeat(np.arange(len(a_sizes)), np.diff(links.starts)), links.columns
    cut = (np.diff(left, prepend=-1) > 0) & (np.diff(right, prepend=-1) > 0)
    group = np.cumsum(cut) - 1
    return group[links.starts[:-1]], group[np.flatnonzero(np.diff(right, prepend=-1))]


def shared_group_links(rows: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, Csr]:
    """The distinct values of ``rows`` and how often each shares a group with an id of the other tokenizer."""
    bits = n_groups.bit_length()
    cells, n = np.unique(rows << bits | a_groups, return_counts=True)
    rows, first = np.unique(cells >> bits, return_index=True)
    ids_by_groups = Csr(np.append(first, len(cells)), cells & (1 << bits) - 1, n)
    cells, n = np.unique(b_groups << 32 | b_ids, return_counts=True)
    groups_by_ids = Csr(starts_of(np.bincount(cells >> 32, minlength=n_groups)), cells & 0xFFFFFFFF, n)
    return rows, product(ids_by_groups, groups_by_ids)


_DIGITS = np.array([list(str(i).ljust(5, "\0").encode()) for i in range(1 << ID_BITS)], np.uint8)


def written_groups(a_ids: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2``, with ``;`` after the last one too, and where the text of each token ends."""
    a_at = np.arange(len(a_ids)) + np.searchsorted(b_groups, a_groups)
    b_at = np.arange(len(b_ids)) + np.searchsorted(a_groups, b_groups, "right")
    text = np.empty((len(a_ids) + len(b_ids), 6), np.uint8)
    text[a_at, :5], text[b_at, :5] = _DIGITS[a_ids], _DIGITS[b_ids]
    text[a_at, 5] = np.where(np.diff(a_groups, append=-1) != 0, ord("|"), ord(","))
    text[b_at, 5] = np.where(np.diff(b_groups, append=-1) != 0, ord(";"), ord(","))
    return text[text > 0], np.cumsum((text > 0).sum(1))


class TokenizerPair:
    """A byte-level BPE (``tokenizer.json``, ids ordered by merge rank) and a sentencepiece model."""

    def __init__(self, definition: str, model: bytes):
        spec = json.loads(definition)
        value = {s: b for b, s in enumerate(byte_symbols())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes([value[c] for c in t]): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        written = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(written)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers; none if the text is empty or one of them does not give its bytes back."""
        if text:
            a, b = self.bytewise.encode_ordinary(" " + text), self.pieces.encode(text)
            whole = b" " + text.encode("utf-8", "surrogatepass")
            if b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> dict:
        """Counts, digest and linked id pairs of every text."""
        ids = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for x in ids for i in x[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        a_groups, b_groups = token_groups(self.a_sizes[a], self.b_sizes[b])
        n_groups = int(a_groups[-1]) + 1 if len(a) else 0
        text_of = np.repeat(np.arange(len(texts)), n_a)
        rows, links = shared_group_links(text_of << ID_BITS | a, a_groups, b, b_groups, n_groups)
        own = np.repeat(rows, np.diff(links.starts))
        pairs = ((own & (1 << ID_BITS) - 1) << ID_BITS | links.columns).astype("<u4")
        cuts = starts_of(np.bincount(own >> ID_BITS, minlength=len(texts)))
        times = links.values.astype("<u4")
        text, ends = written_groups(a, a_groups, b, b_groups)
        ends = np.append(0, ends)[starts_of(n_a + n_b)]
        digests = [hashlib.sha256(text[i : j - 1].tobytes()).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:])]
        first = np.append(a_groups, n_groups)[starts_of(n_a)]
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(first),
            "groups_sha256": digests,
            "pairs": pa.array([pairs[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
            "times": pa.array([times[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
        }


_LOADED: dict[str, TokenizerPair] = {}


def tokenizer_pair(spark: SparkSession, folder: str | None = None):
    """A function for tasks that returns the ``TokenizerPair`` of a folder (``TOKENIZER_DIR`` by default).

    The driver reads ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and
    broadcasts them; their size does not depend on the data.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    key = hashlib.sha256(definition.encode() + model).hexdigest()
    shared = spark.sparkContext.broadcast((definition, model))

    def load() -> TokenizerPair:
        if key not in _LOADED:
            _LOADED[key] = TokenizerPair(*shared.value)
        return _LOADED[key]

    return load


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many texts link each id pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        waiting = 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "n": n})

        for batch in batches:
            held += [np.frombuffer(p, "<u4") for p in batch.column(0).to_pylist()]
            waiting += sum(map(len, held[-batch.num_rows :]))
            if waiting >= COUNTED_PAIRS:
                yield counted()
                waiting = 0
        if held:
            yield counted()

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` pairs in ascending order, the most frequent ones, and their counts.

    All pairs from some count on are taken, found in a histogram of fixed size.
    """
    step = F.floor(8 * F.log2("n")).cast("int")
    bins = sorted(((r.bin, r["count"]) for r in counts.groupBy(step.alias("bin")).count().collect()), reverse=True)
    least, total = 1 << 30, 0
    for place, size in bins:
        total += size
        if total > limit:
            break
        least = place
    found = counts.filter(step >= least).toArrow()
    pairs, n = (found[c].to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    return pairs[order].astype(np.uint32), n[order]


def align_tokenizers(docs: DataFrame, folder: str | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens that two tokenizers make of every whole text, and weigh the links by how common they are.

    Returns, one row per row of ``docs``: doc_id, n_a and n_b (tokens),
    n_groups, n_links (token pairs that share a group), n_best (links whose id
    pair no other pair of the same first id outnumbers), count_sum (over links,
    how many rows link their id pair) and groups_sha256 (of the groups as
    ``a1,a2|b1;a3|b2``).  Texts that are null or empty, or that a tokenizer
    alters, have zeros and an empty digest.  Repeated rows count as rows of
    their own; other columns are ignored.
    """
    spark = docs.sparkSession
    load = tokenizer_pair(spark, folder)

    def align(part: pa.RecordBatch) -> dict:
        return {"doc_id": part.column(1)} | load().align(part.column(0).to_pylist())

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary, times binary"
    path = work_folder(spark, "token-alignment") + "/aligned"
    aligned = map_texts(docs.select("text", "doc_id"), align, schema, limit=SLICE_BYTES)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    aligned = spark.read.parquet(path)
    counts = materialize(count_pairs(aligned))
    # One row per id of the first tokenizer.
    best = np.zeros(1 << ID_BITS, np.int64)
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("n").alias("n")).toArrow()
    best[highest["a"].to_numpy()] = highest["n"].to_numpy()
    shared = spark.sparkContext.broadcast((best, *most_frequent(counts, common_pairs)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, common, numbers = shared.value
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            pairs, times = (columns.pop(c).to_pylist() for c in ("pairs", "times"))
            n_links, n_best, count_sum, rest = [], [], [], []
            for p, t in zip(pairs, times):
                p, t = np.frombuffer(p, "<u4"), np.frombuffer(t, "<u4").astype(np.int64)
                at = np.searchsorted(common, p)
                known = at < len(common)
                known[known] = common[at[known]] == p[known]
                n = numbers[at[known]]
                n_links.append(int(t.sum()))
                n_best.append(int(t[known][n == best[p[known] >> ID_BITS]].sum()))
                count_sum.append(int((t[known] * n).sum()))
                rest.append([{"pair": i, "times": j} for i, j in zip(p[~known].tolist(), t[~known].tolist())])
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            columns |= {"n_links": pa.array(n_links, pa.int64()), "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {"rest": pa.array(rest, kind)})

    ship_package(spark)
    kept = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, row long"
    added = "n_links long, n_best long, count_sum long, rest array<struct<pair:long,times:long>>"
    path = work_folder(spark, "token-alignment") + "/weighed"
    stored = aligned.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "row", "pairs", "times")
    stored.mapInArrow(weigh, f"{kept}, {added}").write.parquet(path, compression="zstd")
    weighed = spark.read.parquet(path)
    # What the table of common pairs leaves out: rare pairs, so no key is hot.
    rest = weighed.select("row", F.inline("rest")).join(counts, "pair")
    top = F.broadcast(spark.createDataFrame(pa.table({"a": highest["a"], "top": highest["n"]})))
    rest = rest.withColumn("a", F.shiftright("pair", ID_BITS)).join(top, "a")
    sums = rest.groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("times"))).alias("_best"), F.sum(F.col("n") * F.col("times")).alias("_sum"))
    whole = weighed.drop("rest").join(sums, "row", "left")
    return whole.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )

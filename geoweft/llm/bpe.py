"""Byte-pair encoding with word ends, and decoding, for whole texts.

Every word keeps a segment tree over the ranks of its adjacent symbol pairs.
The root names the leftmost pair of lowest rank; merging it changes at most
three leaves, each updated up the tree in logarithmic time, until no
mergeable pair is left.  Trees of many words are held as one numpy matrix and
advance together, one merge per word and step.  A text is split at white
space and each distinct run is encoded once per task, then looked up.  Ids of
many runs lie in one array, so that a text's are gathered without a Python
object per word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from .texts import map_texts

# Encoded words kept in one Python worker; the store starts afresh beyond it.
KEPT_WORDS = 400_000
# Symbols advanced together.
BATCH_SYMBOLS = 1 << 21
NONE = np.int64(1) << np.int64(60)
MASK = np.int64(0x7FFFFFFFFFFFFFFF)
SLOT_BITS = 18


def byte_symbols() -> list[str]:
    """The printable stand-in of every byte value: itself if visible in Latin-1, else the next code point from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def _hash_tables(keys: np.ndarray) -> list[tuple[np.int64, np.ndarray, np.ndarray]]:
    """Tables that find the position of a key by one multiplication each; keys that collide move to the next table."""
    tables, left, factor = [], np.arange(len(keys)), 0x1E3779B97F4A7C15
    while len(left):
        at = (keys[left] * np.int64(factor) & MASK) >> (64 - SLOT_BITS - 1)
        _, first = np.unique(at, return_index=True)
        slots, ranks = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, np.int64)
        slots[at[first]], ranks[at[first]] = keys[left[first]], left[first]
        tables.append((np.int64(factor), slots, ranks))
        left, factor = np.delete(left, first), (factor * 5 + 2) & 0x7FFFFFFFFFFFFFFF | 1
    return tables


def _gather(values: np.ndarray, bounds: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries of a packed array (entry i is ``values[bounds[i] : bounds[i + 1]]``) as a new one, with its bounds."""
    first = bounds[entries]
    lengths = bounds[entries + 1] - first
    ends = np.append(0, np.cumsum(lengths))
    return values[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)], ends


class WordBpe:
    """The encoder and decoder described by a ``tokenizer.json`` with lower-casing, word-end BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        self.merged = pairs[:, 2]
        self.tables = _hash_tables(pairs[:, 0] << 17 | pairs[:, 1])
        # Entry n of the packed ids belongs to the n-th run.  Special tokens are kept in upper case, which no other run has.
        self.kept = {token.upper(): n for n, token in enumerate(self.special)}
        self.ids, self.bounds = np.array([*self.special.values()], np.uint16), np.arange(len(self.special) + 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, ``NONE`` for pairs that never merge."""
        keys = left << 17 | right
        out = np.full(len(keys), NONE)
        for factor, slots, ranks in self.tables:
            at = (keys * factor & MASK) >> (64 - SLOT_BITS - 1)
            np.copyto(out, ranks[at], where=slots[at] == keys)
        return out

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` in place (row r holds ``lengths[r]`` of them); returns which remain."""
        n, width = symbols.shape
        column = np.arange(width)
        alive = column < lengths[:, None]
        # Flat copies: row r's column c is entry r * width + c, and node v of its tree entry 2 * width * r + v.
        flat, kept = symbols.reshape(-1), alive.reshape(-1)
        after = np.tile(column + 1, n)
        before = np.tile(column - 1, n)
        tree = np.full((n, 2 * width), NONE)
        pairs = np.flatnonzero(column < lengths[:, None] - 1)
        rank = self._ranks(flat[pairs], flat[pairs + 1])
        tree[:, width:].reshape(n, width)[pairs // width, pairs % width] = np.where(rank < NONE, rank * width + pairs % width, NONE)
        low = width
        while low > 1:
            tree[:, low // 2 : low] = np.minimum(tree[:, low : 2 * low : 2], tree[:, low + 1 : 2 * low : 2])
            low //= 2
        tree = tree.reshape(-1)
        rows = np.arange(n)
        best = tree[1 :: 2 * width]
        while True:
            going = best < NONE
            rows, best = rows[going], best[going]
            if not len(rows):
                return alive
            row, root = rows * width, rows * 2 * width
            rank = best // width
            at = best - rank * width
            gone = after[row + at]
            follow, lead = after[row + gone], before[row + at]
            inside, led = follow < lengths[rows], lead >= 0
            symbol = self.merged[rank]
            flat[row + at] = symbol
            kept[row + gone] = False
            after[row + at] = follow
            before[(row + follow)[inside]] = at[inside]
            fresh = np.full((3, len(rows)), NONE)
            rank = self._ranks(symbol[inside], flat[(row + follow)[inside]])
            fresh[0, inside] = np.where(rank < NONE, rank * width + at[inside], NONE)
            rank = self._ranks(flat[(row + lead)[led]], symbol[led])
            fresh[1, led] = np.where(rank < NONE, rank * width + lead[led], NONE)
            node = np.stack([at, np.where(led, lead, gone), gone]) + width
            tree[root + node] = fresh
            for _ in range(width.bit_length() - 1):
                node >>= 1
                left = root + 2 * node
                tree[root + node] = np.minimum(tree[left], tree[left + 1])
            best = tree[root + 1]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The packed ids of words, non-empty pieces that never merge with their neighbours, and their bounds."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        raw, lengths = np.frombuffer(b"".join(data), np.uint8), np.array([len(d) for d in data], np.int64)
        starts = np.append(0, np.cumsum(lengths))
        order, ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
        size = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(size).tolist():
            members = np.flatnonzero(size == width)
            step = max(1, BATCH_SYMBOLS // width)
            for start in range(0, len(members), step):
                part = members[start : start + step]
                n = lengths[part]
                symbols = np.zeros((len(part), width), np.int64)
                own, ends = _gather(raw, starts, part)
                symbols[np.arange(width) < n[:, None]] = self.inner[own]
                symbols[np.arange(len(part)), n - 1] = self.last[own[ends[1:] - 1]]
                alive = self._merge(symbols, n)
                order.append(part)
                ids.append(symbols[alive].astype(np.uint16))
                counts.append(alive.sum(1))
        return _gather(np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(counts))), np.argsort(np.concatenate(order)))

    def _learn(self, runs: list[str]) -> None:
        """Encode distinct runs of visible characters and keep their ids.

        When too many are kept, the later half goes: frequent words come early.
        """
        if len(self.kept) > KEPT_WORDS:
            self.kept = dict(islice(self.kept.items(), KEPT_WORDS // 2))
            self.bounds = self.bounds[: len(self.kept) + 1]
            self.ids = self.ids[: self.bounds[-1]]
        new = [r for r in runs if r not in self.kept]
        pieces = [(r,) if r.isalpha() else self.pieces.findall(r) for r in new]
        words: dict[str, int] = {}
        numbers = [words.setdefault(p, len(words)) for p in chain.from_iterable(pieces)]
        ids, bounds = _gather(*self.encode_words(list(words)), np.array(numbers, np.int64))
        ends = bounds[np.cumsum([len(p) for p in pieces], dtype=np.int64)]
        self.kept.update(zip(new, range(len(self.kept), len(self.kept) + len(new))))
        self.bounds = np.append(self.bounds, len(self.ids) + ends)
        self.ids = np.append(self.ids, ids)

    def _runs(self, text: str) -> list[str]:
        """The runs between white space of the normalized text; special tokens are runs of their own."""
        if "<|" in text and self.special_split.search(text):
            parts = self.special_split.split(text)
            return [r for p in parts for r in ([p.upper()] if p in self.special else self._runs(p))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split() alone
            return [r for r in regex.split(r"\s+", text) if r]
        return text.split()

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids (16-bit little-endian) of every text; null counts as empty."""
        # Arrow finds the distinct runs without an object for each; an empty text is one empty run.
        runs = pc.split_pattern(pa.array([" ".join(self._runs(t or "")) for t in texts], pa.large_string()), " ")
        found = runs.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        ids, bounds = _gather(self.ids, self.bounds, np.fromiter(map(self.kept.__getitem__, words), np.int64, len(words))[found.indices.to_numpy()])
        ends = (2 * bounds[runs.offsets.to_numpy()]).tolist()
        data = ids.astype("<u2").tobytes()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` with a space between each two, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("H")))


_LOADED: dict[str, WordBpe] = {}


def vocabulary(spark: SparkSession, path: str | None = None):
    """A function for tasks that returns the ``WordBpe`` of a vocabulary file.

    The driver reads the file (``word_bpe_49k.json`` in ``TOKENIZER_DIR`` by
    default) and broadcasts it; its size does not depend on the data.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    key = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    def load() -> WordBpe:
        if key not in _LOADED:
            _LOADED[key] = WordBpe(shared.value)
        return _LOADED[key]

    return load


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns per row doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded text in
    UTF-8).  A null text counts as empty; other columns are ignored.
    """
    load = vocabulary(docs.sparkSession, path)

    def convert(part: pa.RecordBatch) -> dict:
        bpe = load()
        found = bpe.encode_texts(part.column(0).to_pylist())
        return {
            "doc_id": part.column(1),
            "n_tokens": pa.array([len(i) // 2 for i in found], pa.int64()),
            "ids_sha256": [hashlib.sha256(np.frombuffer(i, "<u2").astype("<u4").tobytes()).hexdigest() for i in found],
            "decoded_sha256": [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in found],
        }

    return map_texts(docs.select("text", "doc_id"), convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Numpy views of texts and the batch plumbing shared by the text operators.

Spark hands Python tasks Arrow batches by row count; a batch of very long
texts can be large, so ``map_texts`` cuts each one into slices of bounded
size before the numpy code makes wider copies of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package

# Texts handled at once, in bytes.
SLICE_BYTES = 4 << 20

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, text: int = 0, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts hold about ``limit`` bytes each."""
    column = batch.column(text).fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str, text: int = 0, limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` through ``convert``, which turns a slice of rows (see ``slices``) into the columns of ``schema``."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                yield pa.RecordBatch.from_pydict(convert(part))

    return df.mapInArrow(run, schema)


#: Space and the control characters from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE_KEYS = mix64(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run without white space) of a UTF-8 text, and where each starts."""
    visible = ~IS_SPACE[data]
    edge = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    longest = int(lengths.max())
    powers = np.ones(longest, np.uint64)
    powers[1:] = np.cumprod(np.full(longest - 1, _FACTOR, np.uint64))
    letters = _BYTE_KEYS[data[visible]]
    first = np.cumsum(lengths) - lengths
    letters *= powers[np.arange(len(letters)) - np.repeat(first, lengths)]
    return mix64(np.add.reduceat(letters, first)), starts

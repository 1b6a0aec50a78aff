"""Packing of documents into training sequences of several context sizes.

The ids of a document are cut into full windows of the largest size; what is
left is routed to the smallest size that holds it.  Windows are packed from
the largest size to the smallest: each starts with the longest piece of its
size, and its gap is filled with the longest pieces of shorter sizes that fit,
and at last with the beginning of one that does not.  Sequences of one size
are then dealt to step groups of equal tokens and similar attention cost.

Documents are packed where they are read, in buffers of bounded size, so
nothing is shuffled.  A task hands what does not fill a window on to its next
buffer and ends with at most one padded sequence.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import ship_package
from .bpe import vocabulary
from .texts import slices

SIZES = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 16
BUFFER_TOKENS = 4 << 20
END_ID = 1

# A piece: length, number of its document in the buffer, first id in the document.
Piece = tuple[int, int, int]


def pack_pieces(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> tuple[list[list[Piece]], list[Piece]]:
    """Cut documents of the given lengths into exactly full windows, and the pieces left over (less than the smallest)."""
    largest = sizes[0]
    windows: list[list[Piece]] = []
    pool: list[Piece] = []
    for doc, n in enumerate(lengths):
        full = n - n % largest
        windows += [[(largest, doc, at)] for at in range(0, full, largest)]
        if n > full:
            pool.append((n - full, doc, full))
    pool.sort()
    left: list[Piece] = []
    while pool:
        piece = pool.pop()
        size = min(s for s in sizes if s >= piece[0])
        window, gap = [piece], size - piece[0]
        while gap and pool:
            at = bisect_right(pool, (gap, len(lengths), 0)) - 1
            if at >= 0:
                piece = pool.pop(at)
            else:  # every piece is longer than the gap: use the beginning of the shortest
                n, doc, start = pool.pop(0)
                piece = (gap, doc, start)
                insort(pool, (n - gap, doc, start + gap))
            window.append(piece)
            gap -= piece[0]
        if gap:
            left = window
        else:
            windows.append(window)
    for size in sizes:  # nothing is left to fill the last window: divide it among the smaller sizes
        while sum(p[0] for p in left) >= size:
            window, gap = [], size
            while gap:
                n, doc, start = left.pop(0)
                window.append((min(n, gap), doc, start))
                if n > gap:
                    left.insert(0, (n - gap, doc, start + gap))
                gap -= min(n, gap)
            windows.append(window)
    return windows, left


def step_groups(windows: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group number per window: windows of one size, ``step_tokens`` together, with similar sums of squared piece lengths."""
    groups, base = [0] * len(windows), 0
    by_size: dict[int, list[int]] = {}
    for i, w in enumerate(windows):
        by_size.setdefault(sum(p[0] for p in w), []).append(i)
    for size, members in sorted(by_size.items()):
        n = -(-len(members) * size // step_tokens)
        members.sort(key=lambda i: -sum(p[0] ** 2 for p in windows[i]))
        for place, i in enumerate(members):
            lap, at = divmod(place, n)
            groups[i] = base + (at if lap % 2 == 0 else n - 1 - at)
        base += n
    return groups


def pack_documents(docs: DataFrame, path: str | None = None, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Encode all documents, end each with id 1 and pack them; one row per piece.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence), step_group and
    token_ids (little-endian unsigned 32-bit).  Every sequence is exactly as
    long as one of ``sizes``, but for at most one shorter sequence per task.
    A null text counts as empty and still gives its end id; repeated rows are
    packed like any others.  Other columns are ignored.
    """
    load = vocabulary(docs.sparkSession, path)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 36
        sequences = steps = 0
        held: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, tokens of the document, ids before, ids

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, sequences, steps
            windows, left = pack_pieces([len(h[3]) for h in held], sizes)
            if last and left:
                windows, left = [*windows, left], []
            groups = step_groups(windows)
            rows = []
            for window, group in zip(windows, groups):
                offset = 0
                for n, doc, at in window:
                    doc_id, tokens, before, ids = held[doc]
                    rows.append((doc_id, before + at, n, tokens, task + sequences, offset, task + steps + group, ids[at : at + n].astype("<u4").tobytes()))
                    offset += n
                sequences += 1
            steps += max(groups, default=-1) + 1
            held = [(held[d][0], held[d][1], held[d][2] + at, held[d][3][at : at + n]) for n, d, at in left]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "step_group"]
            for at in range(0, len(rows), 10_000):
                columns = list(zip(*rows[at : at + 10_000]))
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:7]], pa.array(columns[7], pa.binary())], [*names, "token_ids"])

        waiting = 0
        for batch in batches:
            for part in slices(batch):
                for doc_id, ids in zip(part.column(1).to_pylist(), load().encode_texts(part.column(0).to_pylist())):
                    ids = np.append(np.frombuffer(ids, np.uint16), np.uint16(END_ID))
                    held.append((doc_id, len(ids), 0, ids))
                    waiting += len(ids)
                if waiting >= BUFFER_TOKENS:
                    yield from packed(False)
                    waiting = 0
        if held:
            yield from packed(True)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, step_group long, token_ids binary"
    return docs.select("text", "doc_id").mapInArrow(run, schema)

"""Packing: every id lies in one piece, sequences are gapless and nearly unpadded."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from geoweft.llm.packing import SIZES, pack_documents, pack_pieces, step_groups


def test_pieces_cover_documents_exactly():
    rng = random.Random(4)
    for lengths in ([], [1], [2048], [5000, 1], [rng.randint(1, 3000) for _ in range(400)], [1] * 5000, [100_000]):
        windows, left = pack_pieces(lengths)
        assert all(sum(p[0] for p in w) in SIZES for w in windows)
        assert sum(p[0] for p in left) < min(SIZES)
        seen = {d: [] for d in range(len(lengths))}
        for n, doc, start in [p for w in [*windows, left] for p in w]:
            seen[doc].append((start, n))
        for doc, pieces in seen.items():
            ends = [s + n for s, n in sorted(pieces)]
            assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == lengths[doc]
        assert len(step_groups(windows)) == len(windows)


def test_packed_table_matches_the_tokenizer(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "long word " * 9000)], "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    rows = pack_documents(docs.repartition(2)).collect()
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.doc_tokens == len(ids[r.doc_id]) and zlib.crc32(own.tobytes()) == zlib.crc32(r.token_ids)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sum(n not in SIZES for n in sequences.values()) <= 4
    assert pack_documents(docs.limit(0)).count() == 0

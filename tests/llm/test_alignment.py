"""Token alignment against a brute-force version that follows the definition byte by byte."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from geoweft.llm.alignment import Csr, align_tokenizers, product, starts_of, tokenizer_pair

TEXTS = [
    "The quiet river runs past the old mill.",
    "The quiet river runs past the old mill.",
    "Straße, élève, niño: 12,345.67 € 😀 <|endoftext|> <s> don't",
    " leading and  double spaces\n\n\tand a tab ",
    "漢字かな交じり文   ▁ x",
    "ﬁne ligature ½ ａ",
    "unbelievablyunsegmentedwords" * 40,
    "a\x00b",
    "x",
    "",
    None,
]


def brute(pair, texts):
    """The expected rows, from the offsets at which tokens end."""
    found = []
    for text in texts:
        a, b = pair.encode(text)
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes))]
        groups = []
        start = 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(ids, own) if start < e <= cut] for ids, own in zip((a, b), ends)))
            start = cut
        found.append((a, b, groups, Counter((i, j) for x, y in groups for i in x for j in y)))
    counts = Counter(p for *_, links in found for p in links)
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    rows = []
    for a, b, groups, links in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        top = sum(t for p, t in links.items() if counts[p] == best[p[0]])
        total = sum(t * counts[p] for p, t in links.items())
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        rows.append((len(a), len(b), len(groups), sum(links.values()), top, total, digest))
    return rows


@pytest.mark.parametrize("common", [1 << 20, 30, 0])
def test_equals_brute_force_with_and_without_common_pairs(spark, common):
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    rows = {r.doc_id or 0: tuple(r)[1:] for r in align_tokenizers(docs, common_pairs=common).collect()}
    expected = brute(tokenizer_pair(spark)(), TEXTS)
    assert [rows[i] for i in range(len(TEXTS))] == expected
    assert expected[0][3] > 0 and expected[4] == expected[-2] == expected[-1] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs).count() == 0


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))
    a[2], b[4] = 0, 0
    sparse = [Csr(starts_of((m > 0).sum(1)), np.nonzero(m)[1], m[m > 0]) for m in (a, b)]
    for block in (1, 20, 10_000):
        found = product(*sparse, block)
        dense = np.zeros((7, 5), int)
        dense[np.repeat(np.arange(7), np.diff(found.starts)), found.columns] = found.values
        assert (dense == a @ b).all()

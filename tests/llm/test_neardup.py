"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from geoweft.llm.neardup import REGISTERS, duplicate_groups, estimate_jaccard, find_likely, registers, shingle_set
from geoweft.llm.texts import mix64


def _shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return {(rows[i][0], len(sets[i]), smallest[root[i]], rows[i][0] == smallest[root[i]]) for i in range(len(rows))}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for size in (3, 5, 30, 120, 400):
        base = [rng.choice(words) for _ in range(size)]
        for edits in [0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 6, 8, 12]:
            copy = list(base)
            for _ in range(min(edits, size)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "One two", "one  TWO\n", "É two", "é two", "a b", "x" * 50_000]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], "doc_id long, text string, component_id string, class string")
    for blocks in ((512, 4096), (6, 5)):
        assert {tuple(r)[:4] for r in duplicate_groups(docs, 85, *blocks).collect()} == _expected(rows)


def test_pages_of_one_template_are_no_candidates():
    rng = np.random.default_rng(1)
    template = mix64(np.arange(1, 301, dtype=np.uint64))
    sets = [np.unique(np.concatenate([template, mix64(rng.integers(1, 1 << 60, 300).astype(np.uint64))])) for _ in range(300)]
    sizes, sketches = np.array([float(len(s)) for s in sets]), np.stack([registers(s) for s in sets])
    assert find_likely(sketches, sizes, np.ones(300, bool), np.zeros(300, int), 85) == []
    near = np.stack([sketches[0], registers(sets[0][20:]), registers(sets[0][:-30]), sketches[1]])
    found = find_likely(near, np.array([600.0, 580, 570, 600]), np.array([False, True, True, True]), np.zeros(4, int), 85)
    assert {j for pair in found for j in pair} == {0, 1, 2}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c")] * 3 + [(4, "d e f"), (None, "x y"), (None, None)], "doc_id long, text string")
    rows = sorted(map(str, duplicate_groups(docs).collect()))
    assert len(rows) == 6 and all("kept=True" in r for r in rows)
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_joint_estimate_is_close():
    hashes = mix64(np.arange(1, 4001, dtype=np.uint64))
    for shared in (0, 1000, 2500, 3000):
        a, b = np.sort(hashes[:3000]), np.sort(hashes[3000 - shared : 3000 - shared + 1000 + shared // 3])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        found = estimate_jaccard(registers(a)[None], registers(b)[None], np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(found - true) < 4 * 0.5 / REGISTERS**0.5
    assert len(shingle_set("a b c d e f")) == 2

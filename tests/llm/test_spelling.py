"""Spelling variants against a brute-force comparison of all words."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from geoweft.llm.spelling import neighbours, spelling_variants


def one_edit(word: str, letters: str) -> set[str]:
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    changed = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    added = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | changed | added) - {word}


def brute(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    letters = "".join(sorted({c for w in counts for c in w}))
    near = {w: sorted((v for v in one_edit(w, letters) if v in counts), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 5 * counts[w] else None for w, v in near.items()}
    found = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return found


@pytest.mark.parametrize("trie_letters", [40, 8, 6])
def test_equals_brute_force(spark, trie_letters):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcéß") for _ in range(rng.randint(5, 12))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aabbaabb"]
    rows = []
    for i in range(300):
        words = []
        for stem in rng.choices(stems, [5**-(k % 4) for k in range(len(stems))], k=60):
            at = rng.randrange(len(stem) + 1)
            words.append(rng.choice([stem, stem, stem.upper(), stem[:at] + rng.choice("abé") + stem[at:], stem[:at] + stem[at + 1 :]]))
        rows.append((i, " ".join(words) + "_x1"))
    rows += [(None, "Missing missing, missing! MISSING missing"), (None, None), (3, ""), (4, "z" * 90_000), (4, "z" * 90_000)]
    rows += [(9, ("q" * 50 + " ") * 5 + ("q" * 49 + " ") * 30 + ("q" * 20 + "x" + "q" * 29 + " ") * 6)] * 2
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, word string")
    found = spelling_variants(docs, trie_letters).collect()
    expected = brute(rows)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    chain = defaultdict(int)
    for w, form, root, *_ in expected:
        chain[(form is None, form == root)] += 1
    assert len(chain) >= 2


def test_marks_of_the_trie_and_empty_tables(spark):
    words = spark.createDataFrame([("abcdef",), ("abcdefg",), ("bcdef",), ("abxdef",), ("fedcba",)], "word string")
    found = {tuple(r) for r in neighbours(words).collect()}
    one_way = {("abcdefg", "abcdef"), ("abcdef", "bcdef"), ("abxdef", "abcdef")}
    assert found == one_way | {(b, a) for a, b in one_way}
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0

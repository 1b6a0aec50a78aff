"""Fingerprints: stability under edits, and the edited copies against plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from geoweft.llm.fingerprints import edited_fingerprints, fingerprint_text, likeness

COLUMNS = "doc_id long, text string, fingerprint string"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_edited_copies_match_plain_python(spark):
    rng = random.Random(1)
    texts = [_words(rng, rng.choice([1, 5, 80, 900])) for _ in range(60)] + ["", "é€😀x", "a" * 5000, "tie", "tie"]
    rows = [(i * 7, t, "clash") for i, t in enumerate(texts)] + [(10_000, None, None)]
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    assert len(got) == len(rows)
    for (doc_id, text, _), (_, after, _) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint_text(text), fingerprint_text(edited))
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if text == after:
            assert r.near_next == 1
    long_rows = [r for r in got.values() if r.n_chars > 300 and r.doc_id < 60 * 7]
    assert min(r.near_edited for r in long_rows) > 0.5 > max(r.near_next for r in long_rows)


def test_repeated_rows_and_empty_table(spark):
    same = spark.createDataFrame([(1, "one text", None)] * 3 + [(None, "no id", None)], COLUMNS)
    rows = edited_fingerprints(same).collect()
    assert len(rows) == 4 and sum(r.near_next == 1 for r in rows) == 2
    assert edited_fingerprints(same.limit(0)).count() == 0


def reference_likeness(a: str, b: str) -> float:
    """Likeness by the textbook edit distance, for fingerprints of any block sizes."""

    def distance(x, y):
        row = list(range(len(y) + 1))
        for i, c in enumerate(x, 1):
            last, row[0] = row[0], i
            for j, d in enumerate(y, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
        return row[-1]

    signatures = [{int(k): fine, int(k) + 1: coarse} for k, fine, coarse in (f.split(":") for f in (a, b))]
    pairs = [(signatures[0][k], signatures[1][k]) for k in signatures[0].keys() & signatures[1].keys()]
    found = [1 - distance(x, y) / max(len(x), len(y)) for x, y in pairs if x and y]
    return 1.0 if a == b else max(found, default=0.0)


def test_likeness_equals_brute_force_and_repetitive_texts_stay_short(spark):
    rng = random.Random(4)
    text = " ".join(str(rng.random()) for _ in range(300))
    texts = [text, text[:3000] + "edited" + text[3000:], text[: len(text) // 2], text * 2, text[:400], "", "a" * 1_000_000, "ab" * 400_000]
    prints = [fingerprint_text(t) for t in texts]
    assert all(len(p) < 1100 for p in prints)
    rows = spark.createDataFrame([(a, b) for a in prints for b in prints], "a string, b string")
    for r in rows.select("a", "b", likeness(F.col("a"), F.col("b")).alias("found")).collect():
        assert abs(r.found - reference_likeness(r.a, r.b)) < 1e-9
    assert reference_likeness(prints[0], prints[1]) > 0.9

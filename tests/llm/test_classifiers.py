"""The line model against enumeration of all labellings, and both classifiers on odd rows."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from geoweft.llm.language import UNKNOWN, identify_languages, learn_languages
from geoweft.llm.quality import forward_backward, learn_quality, score_quality


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    counts, tie = np.array([1, 4, 6]), 0.7
    evidence = rng.normal(size=counts.sum())
    forward, backward = forward_backward(evidence, counts, tie)
    found, at = 1 / (1 + np.exp(-(forward + backward))), 0
    for n in counts:
        own, total, good = evidence[at : at + n], 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=int(n)):
            labels = np.array(labels)
            weight = np.exp(own @ labels + tie * (labels[1:] == labels[:-1]).sum())
            total, good = total + weight, good + weight * labels
        np.testing.assert_allclose(found[at : at + n], good / total)
        at += n


def test_lines_late_in_long_documents_are_learned(spark):
    clean, junk = "The quiet river runs past the old mill and the garden.", "### $$$ ||| BUY!! BUY!! 999 ###"
    rows = [(i, "\n".join([clean] * 40 + [junk] * 400 * (i % 2) + [clean] * 400 * (1 - i % 2))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    good, bad = learn_quality(docs, labels, F.lit(True)).score(["\n".join([x] * 20) for x in (clean, junk)])
    assert good > 0.7 and bad < 0.3


ODD = [(1, None, None, 9), (1, "", "xx", None), (None, "12 34 !!", "xx", 1), (2, "word " * 60_000, None, 1), (3, "\n\n\n", None, 2)]


def test_odd_rows_and_empty_tables(spark):
    good = [(i, "The quiet river runs past the old mill and the garden.\nIt is a calm day.", "en", 0) for i in range(10, 30)]
    bad = [(i, "### $$$ ||| BUY!! BUY!! BUY!!\n%%% 999 ###", "zz", 0) for i in range(30, 50)]
    docs = spark.createDataFrame(ODD + good + bad, "doc_id long, text string, lang string, quality_score int")
    labels = spark.createDataFrame([(i, int(i < 30), None) for i in range(10, 50)] + [(None, 1, 1), (11, None, 1)], "doc_id long, quality int, toxic int")
    model = learn_quality(docs, labels, F.lit(True))
    rows = score_quality(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.quality_score <= 1 for r in rows)
    assert all((r.quality_score > 0.5) == (r.doc_id < 30) for r in rows if (r.doc_id or 0) >= 10)
    untrained = learn_quality(docs, labels.limit(0), F.lit(True))
    assert score_quality(docs.limit(0), untrained).count() == 0

    profiles = learn_languages(docs, F.lit(True))
    found = identify_languages(docs, profiles).collect()
    assert len(found) == docs.count()
    for r in found:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == UNKNOWN) != letters and 0 <= r.lang_score <= 1
        assert r.lang_pred == r.lang or (r.doc_id or 0) < 10
    none = learn_languages(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {UNKNOWN}

"""Toxicity scores on texts made up for these tests: held-out accuracy, odd rows and missing labels."""

import random

from pyspark.sql import functions as F

from geoweft.llm.toxicity import features, learn_toxicity, score_toxicity

WORDS = "the quiet river runs past old mill and garden where people walk in calm evening light with their children".split()


def made_up(i: int, rng: random.Random) -> tuple[int, str, int]:
    """A row of common words; every third one insults its reader, half of those with a word no list holds."""
    words = rng.choices(WORDS, k=rng.randint(20, 200))
    if i % 3 == 0:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "you loser"]) if i % 2 else "grubnax" + rng.choice(["e", "en", "ig"]))
    return i, " ".join(words), int(i % 3 == 0)


def test_held_out_accuracy_with_words_learned_from_labels(spark):
    rng = random.Random(2)
    rows = [made_up(i, rng) for i in range(600)]
    odd = [(1000, None, None), (1001, "", None), (None, "you idiot, you loser", None), (1002, "word " * 50_000, None), (1003, "!!! 123 ???", None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows + odd + odd[:1]], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    scores = [(r.doc_id, r.toxicity) for r in score_toxicity(docs, model).collect()]
    assert len(scores) == 606 and all(0 <= s <= 1 for _, s in scores)
    held_out = [(i % 3 == 0, s >= 0.5) for i, s in scores if i is not None and i < 600 and i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(s < 0.5 for i, s in scores if i is not None and i >= 1000)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, F.lit(True))
    assert [r.toxicity for r in score_toxicity(docs, model).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_features_tell_who_is_meant_and_what_is_hidden():
    near, far = features("You are an idiot", {}), features("an idiot" + " word" * 20 + " you", {})
    assert near[7] > far[7] == 0 and near[0] == far[0] == 1
    assert features("SHOUTING id10t sooooo", {})[13] == 2 / 3
    assert features("grubnaxen", {"grubnax": 2.0})[2:5] == [1.0, 1.0, 2.0]
    assert len(features(None, {})) == len(near)

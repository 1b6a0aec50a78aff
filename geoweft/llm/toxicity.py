"""Toxic documents from gradient-boosted trees over dense features.

Two lexicons give most of the evidence: a short list of common insults, and
words and word beginnings that labelled toxic documents use much more often
than clean ones.  Beside their densities, the features measure how near such
words stand to a second person ("you are ..."), and how much a text shouts or
hides words (capitals, exclamation marks, letters mixed with symbols or drawn
out).  Isotonic regression turns the trees' scores into probabilities.

The documents that a lexicon was learned from would look easier than others.
So labelled documents are dealt to folds, and the features of each fold use
what the other folds teach.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranges import materialize
from .texts import map_texts

# The model is fitted on at most so many labelled documents, chosen by a hash of their id.
TRAIN_DOCUMENTS = 8_000
# Learned entries: at most so many, each in at least so many toxic documents, used so much more often there (natural logarithm).
LEXICON_ENTRIES, MIN_DOCUMENTS, MIN_EVIDENCE = 4_000, 3, 1.5
FOLDS = 4
THRESHOLD = 0.5
TREES, DEPTH = 30, 3

# Insults in English, German, Spanish and French.
INSULTS = frozenset(
    """
    asshole bastard bitch clown coward crap creep cretin disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile jerk liar loser losers
    lunatic moron moronic morons parasite pathetic pig retard retarded scum scumbag shit shut stupid sucker trash ugly useless vermin worthless
    abschaum arsch arschloch bastard blöd dreck drecksau dumm dummkopf hurensohn idioten miststück schwachkopf trottel versager wertlos widerlich
    asqueroso basura cabrón escoria estúpida estúpido imbécil inútil mierda payaso perdedor puta puto tonto
    abruti connard connasse crétin débile dégoûtant imbéciles merde minable ordure pitoyable pourriture raclure salaud salope stupide
    """.split()
)
# Pronouns of the second person in the same languages.
SECOND_PERSON = frozenset(
    """
    you your yours yourself yourselves u ur dich dein deine deinen deiner deinem dir du euch euer eure ihr
    ti tu tus tú usted ustedes vosotros vuestro te toi ton ta tes vos votre vous
    """.split()
)
# Words between an insult and the person it is aimed at.
REACH = 4
BEGINNINGS = range(4, 8)

_WORD = re.compile(r"[^\W_]+(?:[*@$!#0-9][^\W_]+)*")
_HIDDEN = re.compile(r"[^\W\d_][*@$!#0-9]+[^\W\d_]|(.)\1\1")


def entries(word: str) -> list[str]:
    """What a lexicon may hold of a lower-case word: its beginnings and, marked by a full stop, the whole word."""
    return [word[:n] for n in BEGINNINGS if n < len(word)] + [word + "."]


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The evidence of one whole text; null counts as empty."""
    text = text or ""
    written = _WORD.findall(text)
    words = [w.lower() for w in written]
    memory: dict[str, float] = {}
    for w in set(words):
        strength = max((lexicon.get(e, 0.0) for e in entries(w)), default=0.0)
        if strength:
            memory[w] = strength
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    learned = [i for i, w in enumerate(words) if w in memory]
    persons = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON] or [-1000])
    hits = np.array(sorted({*insults, *learned}), int)
    place = np.searchsorted(persons, hits)
    gap = np.minimum(np.abs(persons[np.minimum(place, len(persons) - 1)] - hits), np.abs(persons[np.maximum(place - 1, 0)] - hits))
    n, letters = max(len(words), 1), max(len(text), 1)
    return [
        float(len(insults)),
        len(insults) / n,
        float(len(learned)),
        len(learned) / n,
        max(memory.values(), default=0.0),
        sum(memory[words[i]] for i in learned) / n,
        float(len({words[i] for i in learned})),
        float((gap <= REACH).sum()) / n,
        float((persons >= 0).sum()) / n,
        sum(map(str.isupper, text)) / letters,
        sum(len(w) > 2 and w.isupper() for w in written) / n,
        (text.count("!") + text.count("?")) / letters,
        sum(map(text.count, ".,;:")) / letters,
        sum(_HIDDEN.search(w) is not None for w in written) / n,
        float(np.log1p(len(text))),
    ]


@dataclass
class ToxicityModel:
    """A learned lexicon, the trees and their calibration; without trees every text scores ``share``."""

    lexicon: dict[str, float]
    share: float
    trees: object = None
    calibration: object = None


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """How much more often an entry stands in toxic documents: the smoothed logarithm of the ratio."""
    return np.log((toxic + 0.1) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """The lexicon of all folds of ``sample`` (text, label, fold), and then those without each fold."""

    def convert(part: pa.RecordBatch) -> dict:
        counts: dict[tuple[str, int, int], int] = {}
        for text, label, fold in zip(*(c.to_pylist() for c in part.columns)):
            for entry in {e for w in {w.lower() for w in _WORD.findall(text or "")} for e in entries(w)}:
                counts[entry, label, fold] = counts.get((entry, label, fold), 0) + 1
        names, labels, folds = zip(*counts) if counts else ((), (), ())
        return {
            "entry": pa.array(names, pa.string()),
            "label": pa.array(labels, pa.int32()),
            "fold": pa.array(folds, pa.int32()),
            "n": pa.array(counts.values(), pa.int64()),
        }

    cells = [(label, fold) for label in (1, 0) for fold in range(FOLDS)]
    own = lambda label, fold: (F.col("label") == label) & (F.col("fold") == fold)
    totals = sample.agg(*[F.count(F.when(own(*c), 1)) for c in cells]).first()
    n_toxic, n_clean = np.array(totals, float).reshape(2, FOLDS)
    found = map_texts(sample.select("text", "label", "fold"), convert, "entry string, label int, fold int, n long")
    found = found.groupBy("entry").agg(*[F.coalesce(F.sum(F.when(own(*c), F.col("n"))), F.lit(0)).alias(f"n{i}") for i, c in enumerate(cells)])
    toxic, clean = (sum((F.col(f"n{i}") for i in part), F.lit(0)) for part in (range(FOLDS), range(FOLDS, 2 * FOLDS)))
    ratio = F.log((toxic + 0.1) / (n_toxic.sum() + 1)) - F.log((clean + 0.5) / (n_clean.sum() + 1))
    found = found.filter((toxic >= MIN_DOCUMENTS) & (ratio >= MIN_EVIDENCE))
    rows = found.orderBy(-ratio * F.sqrt(toxic), "entry").limit(LEXICON_ENTRIES).collect()
    counts = np.array([r[1:] for r in rows], float).reshape(-1, 2, FOLDS)
    lexicons = []
    for left_out in (None, *range(FOLDS)):
        used = [f for f in range(FOLDS) if f != left_out]
        strength = _evidence(counts[:, 0, used].sum(1), counts[:, 1, used].sum(1), n_toxic[used].sum(), n_clean[used].sum())
        lexicons.append({r.entry: float(s) for r, s in zip(rows, strength) if s >= MIN_EVIDENCE})
    return lexicons


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, documents: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic) where ``usable`` holds.

    The sample is bounded by ``documents``; their whole texts are used.  The
    trees learn from three quarters of it, the calibration from the rest.
    """
    chosen = labels.filter(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    sample = materialize(docs.select("text", "doc_id").join(F.broadcast(chosen), "doc_id").select("text", "label", fold))
    lexicons = learn_lexicons(sample)

    def convert(part: pa.RecordBatch) -> dict:
        texts, folds = part.column(0).to_pylist(), part.column(2).to_pylist()
        return {"features": [features(t, lexicons[1 + f]) for t, f in zip(texts, folds)], "label": part.column(1), "fold": part.column(2)}

    rows = map_texts(sample.select("text", "label", "fold"), convert, "features array<double>, label int, fold int")
    rows = materialize(rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double"), "fold").coalesce(4))
    fitted, checked = rows.filter(F.col("fold") > 0), rows.filter(F.col("fold") == 0)
    classes = {(bool(r.fold), r.label) for r in rows.select("label", F.col("fold").cast("boolean").alias("fold")).distinct().collect()}
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if len(classes) < 4:
        return ToxicityModel(lexicons[0], share)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1, minInstancesPerNode=2, cacheNodeIds=False).fit(fitted)
    scored = trees.transform(checked).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw").fit(scored)
    return ToxicityModel(lexicons[0], share, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every row of ``docs``.

    Whole texts are scored; null and empty texts are scored by their lack of
    evidence.  Repeated rows are scored like any others, and other columns are
    ignored.
    """
    lexicon = model.lexicon

    def convert(part: pa.RecordBatch) -> dict:
        return {"doc_id": part.column(1), "features": [features(t, lexicon) for t in part.column(0).to_pylist()]}

    if model.trees is None:
        return docs.select("doc_id", F.lit(float(model.share)).alias("toxicity"))
    rows = map_texts(docs.select("text", "doc_id"), convert, "doc_id long, features array<double>")
    scored = model.trees.transform(rows.withColumn("features", array_to_vector("features")))
    scored = scored.select("doc_id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(scored).select("doc_id", F.col("prediction").alias("toxicity"))

"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  Three consecutive letters are
bound into one vector by shifting the first twice and the second once and
multiplying all three; a text is the sum of its three-letter vectors.  A
language's prototype is the sum over its labelled texts, and a text gets the
language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .texts import map_texts, mix64, slices

DIMENSIONS = 1024
# Letters are hashed into this many vectors; 0 stands for everything between words.
LETTERS = 1024
UNKNOWN = "und"
# Texts of foreign letters or random ones rarely have a higher cosine with any language, however long they are.
CHANCE = 0.1
# With fewer different trigrams than this, prose may score as low as that.
TELLING_TRIGRAMS = 50

_TABLES: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    if not _TABLES:
        points = np.arange(0x110000)
        letters = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
        _TABLES["letter"] = np.where(letters, 1 + mix64(points.astype(np.uint64)) % np.uint64(LETTERS - 1), 0).astype(np.int64)
        signs = (np.random.default_rng(11).integers(0, 2, (LETTERS, DIMENSIONS)) * 2 - 1).astype(np.int8)
        _TABLES["first"], _TABLES["second"], _TABLES["third"] = np.roll(signs, 2, 1), np.roll(signs, 1, 1), signs
    return _TABLES


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-letter codes of a text, lower-cased, and their counts; none without a letter."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _tables()["letter"][points]
    codes = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    return np.unique(codes[letters[1:-1] > 0], return_counts=True)


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the bound vectors of ``codes``, each ``counts`` times."""
    t, total = _tables(), np.zeros(DIMENSIONS)
    for at in range(0, len(codes), 4096):
        c = codes[at : at + 4096]
        bound = t["first"][c // LETTERS**2] * t["second"][c // LETTERS % LETTERS] * t["third"][c % LETTERS]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def chance_score(counts: np.ndarray) -> float:
    """The score below which a text with these trigram counts is no better than chance.

    The cosine of prose grows with its trigrams, and repeated ones add little.
    It is 0 for texts too short to tell, and rises to ``CHANCE`` at twice
    ``TELLING_TRIGRAMS``.
    """
    different = counts.sum() ** 2 / max((counts**2).sum(), 1)
    return CHANCE * float(np.clip(different / TELLING_TRIGRAMS - 1, 0, 1))


@dataclass
class LanguageProfiles:
    """One unit vector per language."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """The most similar language, its cosine and the text's chance score; ``und`` and 0 without a letter or a learned language."""
        codes, counts = trigrams(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0, 0.0
        vector = bundle(codes, counts)
        cosines = self.prototypes @ vector / max(np.linalg.norm(vector), 1e-12)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), chance_score(counts)


def learn_languages(docs: DataFrame, usable: Column) -> LanguageProfiles:
    """Build the prototypes from text and non-null ``lang`` of all rows where ``usable`` holds.

    Each task sums the vectors of its own rows per language, so what is
    shuffled and what reaches the driver is one vector per language.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                by_language: dict[str, list] = {}
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    by_language.setdefault(lang, []).append(text)
                for lang, texts in by_language.items():
                    sums[lang] = sums.get(lang, 0) + bundle(*trigrams(" ".join(texts)))
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "vector": pa.array([vector.tolist()], pa.list_(pa.float64()))})

    known = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    parts = known.mapInArrow(run, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("v")).collect()
    languages = sorted({r.lang for r in sums})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in sums:
        prototypes[languages.index(r.lang), r.pos] = r.v
    return LanguageProfiles(languages, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred``, ``lang_score``, ``lang_chance``, which replace columns of those names.

    Whole texts are read.  A text that scores below ``lang_chance`` is no more
    like the language than unrelated letters of that length.  Null texts and texts without a letter get ``und``
    and score 0.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_chance")
    rest = [c for c in docs.columns if c != "text"]
    schema = docs.select("text", *rest).schema.add("lang_pred", "string").add("lang_score", "double").add("lang_chance", "double")

    def convert(part: pa.RecordBatch) -> dict:
        found = [profiles.identify(t) for t in part.column(0).to_pylist()]
        columns = dict(zip(part.schema.names, part.columns))
        scores = {c: pa.array([f[i] for f in found], pa.float64()) for i, c in ((1, "lang_score"), (2, "lang_chance"))}
        return columns | {"lang_pred": pa.array([f[0] for f in found], pa.string())} | scores

    return map_texts(docs.select("text", *rest), convert, schema).select(*docs.columns, "lang_pred", "lang_score", "lang_chance")

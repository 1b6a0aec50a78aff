"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of the source tables.  All but the last return documents with their
original columns.  ``run`` stores every result in the shared checkpoint folder
and reads it again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweft.llm.language import UNKNOWN, identify_languages, learn_languages
from geoweft.llm.line_dedup import remove_repeated_runs
from geoweft.llm.neardup import drop_near_duplicates
from geoweft.llm.packing import pack_documents
from geoweft.llm.quality import THRESHOLD, learn_quality, score_quality
from geoweft.session import work_folder
from geoweft.sources.tables import read_table

# Documents that share this percentage of their word shingles are copies of each other.
COPY_PERCENT = 80


# The columns that stages read or change.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Callable) -> Callable:
    """``stage`` with all other columns under names of their own, so that none clashes with what it adds."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in COLUMNS else f"column_{i}" for i, c in enumerate(docs.columns)]
        kept = stage(spark, docs.toDF(*names), sf_dir)
        return kept.select(*names).toDF(*docs.columns)

    return run


@keeping_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores as bad.

    A null text counts as one empty line, and repeated rows are judged alike.
    """
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return score_quality(docs, model).filter(F.col("quality_score") >= THRESHOLD).select(*docs.columns)


@keeping_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and set ``lang`` of the others to the one found.

    Texts that are null or hold no letter have none.  If no document has a
    language to learn from, all stay as they are.
    """
    profiles = learn_languages(docs, F.lit(True))
    if not profiles.languages:
        return docs
    found = identify_languages(docs, profiles)
    found = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= F.col("lang_chance")))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@keeping_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that occurred before, and documents that consist of such passages.

    What is left of a document after ``COPY_PERCENT`` of it went is a scrap of
    a copy: too little for the next stage to tell what it was.
    """
    found = remove_repeated_runs(docs)
    found = found.filter((F.col("removed_lines") == 0) | ((F.trim("text") != "") & (F.col("removed_share") * 100 < COPY_PERCENT)))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeping_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that of the smallest id."""
    return drop_near_duplicates(docs, COPY_PERCENT)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of several sizes; a null text gives only its end id."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed sequences."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The pipeline's stages over the smallest tables, and over documents with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoweft.llm import queries


def test_stages_keep_the_columns_and_most_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = [(None, None, None, None, None), (-1, "", "en", None, 0), (-2, "12 34", None, "s", 5), (-3, "The same text. " * 40, "en", "s", 600), (-3, "The same text. " * 40, "en", "s", 600)]
    kept = docs.union(spark.createDataFrame(odd, docs.schema))
    before = kept.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, sf0001).collect(), docs.schema)
        assert kept.columns == docs.columns, name
        assert 0.4 * before < kept.count() <= before
        before = kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_copies_of_four_fifths_similarity_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    edited = [*words[:50], "other", *words[51:80], "another", *words[81:]]
    # 100 shingles each, of which 90 are shared: 90 / 110 = 0.818.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "something else")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_no_scrap_of_a_copy_stays(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(40)]
    edited = [*lines[:20], "one line that only the second document holds, and nobody else", *lines[21:]]
    own = [" ".join(f"v{i}x{j}" for j in range(12)) for i in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(edited)), (3, "\n".join(own + lines[:30]))]
    kept = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates):
        kept = stage(spark, kept, "")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: rows[0][1], 3: "\n".join(own)}


def test_columns_of_any_name_stay(spark, sf0001):
    """Columns called like those that stages add keep their values."""
    extra = ["quality_score", "lang_pred", "lang_score", "lang_chance", "removed_lines", "removed_share", "row", "key", "starts"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in extra])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf0001).collect(), docs.schema)
    rows = docs.select("doc_id", *extra).collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text), (5, text), (5, text + " end"), (None, text), (None, text), (7, text)]  # one document, delivered in several ways
    rows += [(None, "only without an id")] * 2 + [(None, "also without an id"), (8, ""), (8, ""), (9, None), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len([r for r in kept if r[0] == 5 and r[1].startswith(text)]) == 1
    rest = [r for r in kept if r[0] != 5]
    assert sorted(rest, key=str) == sorted([(None, "only without an id"), (None, "also without an id"), (8, ""), (9, None), (None, None)], key=str)


def test_short_clean_texts_have_a_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    short = ["Von.", "Yes.", "Bring a warm jumper.", "Zwei Vögel zwitschern.", "Quick fix works."]
    foreign = "съешь же ещё этих мягких французских булок да выпей чаю, широкая электрификация южных губерний даст мощный толчок подъёму сельского хозяйства"
    rows = [(-1 - i, t, None) for i, t in enumerate([*short, foreign])]
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(spark.createDataFrame(rows, docs.schema)), sf001)
    missing = docs.filter(F.col("text").rlike("[a-z]")).join(kept, "doc_id", "left_anti")
    assert missing.count() == 0
    assert sorted(r.doc_id for r in kept.filter("doc_id < 0").collect()) == [-5, -4, -3, -2, -1]


def test_all_documents_stay_without_a_known_language(spark):
    docs = spark.createDataFrame([(1, "A clean text.", None), (2, "", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


@pytest.mark.parametrize("job", [queries.document_quality, queries.document_languages])
def test_held_out_accuracy(spark, sf001, job):
    found = job(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/{'labels' if job is queries.document_quality else 'documents'}.parquet")
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    right = [(r.predicted == r.quality) if job is queries.document_quality else (r.lang_pred == r.lang) for r in rows]
    assert len(right) > 50 and sum(right) >= 0.93 * len(right)

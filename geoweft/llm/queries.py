"""Jobs over whole tables: each applies one operator with its production settings.

Every function takes the session and the folder that holds the tables
``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .alignment import align_tokenizers
from .bpe import encode_and_decode
from .embeddings import embedding_groups
from .fingerprints import edited_fingerprints
from .html import extract_pages
from .language import identify_languages, learn_languages
from .line_dedup import remove_repeated_runs
from .neardup import duplicate_groups
from .packing import pack_documents
from .quality import THRESHOLD, learn_quality, score_quality
from .spelling import spelling_variants
from .toxicity import THRESHOLD as TOXIC
from .toxicity import learn_toxicity, score_toxicity
from .warc import archive_pages, read_records


def remainder(of: int) -> Column:
    """A stable split of documents: the CRC-32 of the id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"), remainder(5) != 0)
    scored = score_quality(docs, model)
    held_out = F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out")
    score = F.col("quality_score")
    return scored.select("doc_id", held_out, score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return edited_fingerprints(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents")).withColumn("ids_crc32", F.crc32("token_ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "step_group")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(read_table(spark, sf_dir, "documents")).drop("row", "stays")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that occurred in the corpus before, and how many lines that took."""
    return remove_repeated_runs(read_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    return encode_and_decode(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), learn_languages(docs, remainder(3) != 1))
    held_out = F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return embedding_groups(read_table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back by its offset."""
    return read_records(archive_pages(read_table(spark, sf_dir, "pages"))).drop("payload")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are in the corpus."""
    return align_tokenizers(read_table(spark, sf_dir, "documents"))


def grouped_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All frequent words with their most likely right form."""
    return spelling_variants(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"), remainder(5) != 0)
    held_out = F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out")
    score = F.col("toxicity")
    return score_toxicity(docs, model).select("doc_id", held_out, score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"))

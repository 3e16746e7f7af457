"""Corpus operators with production settings, exposed as functions of ``(spark, source)``.

``source`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``pages``.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm import (
    exact_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    toxicity,
)
from tillmark.llm.frames import text_or_empty
from tillmark.llm.tokens import read_tokenizer
from tillmark.llm.training import is_held_out
from tillmark.sources.files import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(source, name))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that specifies a query's result, for documentation and tests."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, source, "documents"))


def pack(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return pieces with ``ids`` and a checksum."""
    tokenizer = read_tokenizer(TOKENIZER_FILE, tokenizer_folder)
    return packing.pack_documents(
        docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_tokens",
        "padding",
        "ids",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack(read_table(spark, source, "documents")).drop("ids")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest of each group as kept."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_exact_duplicates(
        docs, exact_dedup.without_white_space, prefer_longest=True
    )
    digest = F.sha2(exact_dedup.without_white_space(text_or_empty()), 256)
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return per-document statistics."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(
        docs, min_length=200, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, source, "pages")
    model = html_extraction.fit_extractor(pages)
    texts = html_extraction.extract_main_text(pages, model, carry=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_copy_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.similarity_classes(read_table(spark, source, "documents"))


def quality_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return quality_rules.apply_quality_rules(read_table(spark, source, "documents"))


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = read_table(spark, source, "documents")
    held_out = is_held_out(folds=3, fold=1)
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the labels are held out."""
    docs = read_table(spark, source, "documents")
    held_out = is_held_out(folds=3, fold=1)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, source, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model, carry=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being good text. A fifth of the labels are held out."""
    docs = read_table(spark, source, "documents")
    held_out = is_held_out(folds=5, fold=0)
    labels = read_table(spark, source, "labels").where(~held_out)
    model = quality_classifier.fit_quality(docs, labels)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return quality_classifier.score_quality(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )

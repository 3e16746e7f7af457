"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the input documents for the next stage; the
final stage returns the packed sequence segments with their token IDs. ``sf_dir`` is the directory
containing the ``documents`` and ``labels`` tables.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm import exact_dedup, jaccard_join, mixing, queries, toxicity
from tillmark.llm.frames import checkpoint_and_release_shuffles
from tillmark.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    corpus, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(corpus, labels), queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, or the first on a tie."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.without_white_space, prefer_longest=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(docs, numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents, including repeats, and pack them into 2048-token sequences."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, saving each result to the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )

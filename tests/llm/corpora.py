"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the operators' internal columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "row id hash content rank serial _salt variant start runs drawn source_key fewest cumulative"
    " group cell words lines node parent place count label a.b"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and optional language and source."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    records = [dict(zip(column_types, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(column_types))
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate ``num_words`` words of one to four random syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def collect_texts_by_id(docs: DataFrame) -> dict[int, str | None]:
    return dict(docs.select("doc_id", "text").collect())

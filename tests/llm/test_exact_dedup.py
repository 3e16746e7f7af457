"""Tests for exact deduplication."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    without_white_space,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, medium):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.get_reference_sql("exact_copies"))
        result = queries.exact_copies(spark, medium)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_keeps_lowest_id_unless_prefer_longest_is_set(spark):
    docs = make_documents(
        spark, [(1, "ab"), (3, "a\x0b\tb"), (2, " a\nb"), (4, "a\xa0b"), (5, "Ab")]
    )
    unique_rows = [(4, 4, 1, True), (5, 5, 1, True)]
    by_id = mark_exact_duplicates(docs, without_white_space).select(*DEDUP_COLUMNS)
    assert_rows_equal(
        by_id, [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), *unique_rows]
    )
    by_length = mark_exact_duplicates(
        docs, without_white_space, prefer_longest=True
    ).select(*DEDUP_COLUMNS)
    assert_rows_equal(
        by_length, [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), *unique_rows]
    )


@pytest.mark.parametrize("rows", [12, 3000])
def test_hash_collisions_do_not_merge_distinct_texts(spark, rows):
    docs = make_documents(spark, [(n, f"text {n % 3}") for n in range(rows)])
    marked = mark_exact_duplicates(docs, hash_of=F.length).select(*DEDUP_COLUMNS)
    assert_rows_equal(marked, [(n, n % 3, rows // 3, n < 3) for n in range(rows)])


def test_skewed_key_is_spread_across_partitions_and_keeps_one_row(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    docs = spark.range(9000).selectExpr(
        "if(id % 2 = 0, -1, id) doc_id", "string(doc_id) text"
    )
    skewed_docs = (
        mark_exact_duplicates(docs)
        .withColumn("task", F.spark_partition_id())
        .where("doc_id = -1")
    )
    result = skewed_docs.toPandas()
    assert (len(result), result.kept.sum(), set(result.group_size)) == (4500, 1, {4500})
    assert result.task.value_counts(normalize=True).max() < 0.3


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "é" * 2_000_000
    rows = [
        (None, ""),
        (7, None),
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (9, long_text),
        (8, long_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "KEPT")
    marked = mark_exact_duplicates(docs).drop("text").collect()
    expected = [(None, 7, 2, False), (7, 7, 2, True), (1, 1, 2, True), (1, 1, 2, False)]
    expected += [(None, None, 1, True), (9, 8, 2, False), (8, 8, 2, True)]
    assert_rows_equal(
        [[row[name] for name in DEDUP_COLUMNS] for row in marked], expected
    )
    assert_conflicting_columns_preserved(marked)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "KEPT"), [(n, "mine") for n in (7, 1, None, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []

"""Tests for source mixing using Poisson resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tillmark.llm import frames, queries
from tillmark.llm.mixing import mix_sources, compute_sampling_rates


@pytest.fixture
def docs(spark):
    """Return 18,000 web documents and 2,000 book documents of ten bytes each."""
    return spark.range(20_000).selectExpr(
        "id doc_id", "lpad(id, 10, '0') text", "if(id % 10 = 0, 'books', 'web') source"
    )


def test_sampling_rates_follow_weights_or_temperature(docs):
    weighted_rates = compute_sampling_rates(
        docs, {"books": 3, "web": 1, "absent": 5}, epochs=2
    )
    assert_rows_equal(
        weighted_rates, [("books", 20_000, 0.75, 15.0), ("web", 180_000, 0.25, 5 / 9)]
    )
    temperature_rates = compute_sampling_rates(docs)
    assert_rows_equal(
        temperature_rates, [("books", 20_000, 0.25, 2.5), ("web", 180_000, 0.75, 5 / 6)]
    )


def test_sample_counts_are_poisson_and_match_source_weights(docs):
    mixed = mix_sources(docs).collect()
    assert Counter(row.source for row in mixed)["web"] == pytest.approx(
        15_000, rel=0.03
    )
    sample_counts = Counter(row.doc_id for row in mixed if row.source == "books")
    frequencies = Counter(sample_counts[doc_id] for doc_id in range(0, 20_000, 10))
    for count in range(8):
        expected = 2000 * math.exp(-2.5) * 2.5**count / math.factorial(count)
        assert abs(frequencies[count] - expected) < 4 * math.sqrt(expected)
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)


def test_high_sampling_rate_does_not_underflow(docs):
    mixed = mix_sources(docs.where("doc_id < 2000"), {"books": 1}, epochs=200)
    counts = mixed.groupBy("doc_id").count()
    num_books, mean, variance = counts.agg(
        F.count("*"), F.avg("count"), F.variance("count")
    ).first()
    assert (num_books, mean) == (200, pytest.approx(2000, abs=12))
    assert variance == pytest.approx(2000, rel=0.35)


def test_order_is_shuffled_and_depends_only_on_seed(docs, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    baseline = mix_sources(docs).toPandas()
    assert abs(baseline.doc_id.corr(baseline.index.to_series())) < 0.03
    assert (baseline.doc_id.diff() == 0).sum() < 10
    assert not baseline.equals(mix_sources(docs, seed=1).toPandas())
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    assert baseline.equals(mix_sources(docs.repartition(5)).toPandas())


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, long_text),
        (1, None),
        *[(2, "b", None, "s")] * 2,
        (3, "", None, "blank"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "copy")
    mixed = mix_sources(docs, temperature=1, epochs=12).drop("text").collect()
    sample_counts = Counter(row.doc_id for row in mixed)
    assert set(sample_counts) == {None, 1, 2}
    assert sample_counts[2] == 2 * len({row.copy for row in mixed if row.doc_id == 2})
    assert_conflicting_columns_preserved(mixed)


def test_handles_empty_input_and_empty_or_negative_weights(spark, docs):
    assert mix_sources(make_documents(spark, [])).collect() == []
    assert mix_sources(docs, {}).collect() == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, {"web": -1})


def test_query_plan_has_no_python_udfs(spark, small):
    mixed = queries.source_mix(spark, small)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert mixed.select("source").distinct().count() == 20

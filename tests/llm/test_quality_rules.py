"""Tests for text statistics and robust outlier detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents,
    generate_text,
    collect_texts_by_id,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.covariance import chi_square_quantile, fit_mcd
from tillmark.llm.quality_rules import apply_quality_rules


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.975, dof) for dof in (1, 2, 5)]
    assert quantiles == pytest.approx([5.0239, 7.3778, 12.8325], abs=1e-4)


def test_mcd_recovers_mean_and_covariance_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    # These are multivariate outliers: neither coordinate is extreme on its own.
    inliers = rng.multivariate_normal([50, 9], covariance, 4000)
    outliers = rng.normal([80, -21], 2, (1000, 2))
    x0, x1 = np.concatenate([inliers, outliers]).T
    columns = {"group": [1] * 5000, "n": range(5000), "x0": x0, "x1": x1}
    points = spark.createDataFrame(pa.table(columns))
    models = fit_mcd(points, dimensions=2)
    model = models.table.first()
    cholesky_factor = np.array([[model.l_0_0, 0], [model.l_1_0, model.l_1_1]])
    assert (model.m_0, model.m_1) == pytest.approx((50, 9), abs=1.5)
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, rel=0.15)
    flagged_ids = [
        row.n for row in models.with_distance(points).where("distance > 20").collect()
    ]
    assert set(range(4000, 5000)) <= set(flagged_ids) and len(flagged_ids) < 1005


def test_query_computes_exact_statistics_and_flags_low_quality_text(spark, medium):
    texts = collect_texts_by_id(queries.read_table(spark, medium, "documents"))
    result = queries.quality_outliers(spark, medium)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert {n: row[1:6] for n, row in rows_by_id.items()} == {
        n: brute_force.text_statistics(text) for n, text in texts.items()
    }
    for row in rows_by_id.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    predictions_by_label = {0: [], 1: []}
    for doc_id, quality, _ in queries.read_table(spark, medium, "labels").collect():
        if not rows_by_id[doc_id].base_failed:
            predictions_by_label[quality].append(rows_by_id[doc_id].kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.98
        and np.mean(predictions_by_label[0]) < 0.05
    )


def test_detects_outliers_per_source_and_handles_edge_cases(spark):
    rng = random.Random(0)

    def generate_tabular_text() -> str:
        return generate_text(rng, 80).replace(" ", "| ")

    rows = [(n, generate_text(rng, 80), None, None) for n in range(150)]
    rows += [(n, generate_tabular_text(), None, "tables") for n in range(150, 180)]
    rows += [
        (200, generate_tabular_text(), None, None),
        (201, generate_text(rng, 80), None, "tables"),
    ]
    rows += [
        (202, generate_tabular_text(), "rare", "lone"),
        (None, generate_text(rng, 80), "rare", "lone"),
        rows[0],
    ]
    edge_cases = [
        None,
        "",
        " \n\x0b\n",
        "a b a b a\n\na b a b a\n \n \n<é>",
        "x " * 300_000,
        "a b",
    ]
    rows += [(300 + n, text) for n, text in enumerate(edge_cases)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "kept", "n_words", "x0"
    )
    result = apply_quality_rules(docs, smallest_group=20).collect()
    counts = sorted((row[:6] for row in result), key=repr)
    expected = [(row[0], *brute_force.text_statistics(row[1])) for row in rows]
    assert counts == sorted(expected, key=repr)
    assert {row.doc_id for row in result if not row.kept} == {
        200,
        201,
        202,
        *range(300, 306),
    }


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []

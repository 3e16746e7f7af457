"""Tests for the compression-based quality classifier and shared training helpers."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table
from tillmark.llm import queries
from tillmark.llm.quality_classifier import QualityModel, fit_quality, score_quality
from tillmark.llm.training import (
    Calibration,
    is_held_out,
    sample_labelled_texts,
    logistic,
    without_near_copies,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic spam vocabulary.
JUNK = "BUY $$$ NOW!! ### 100%"


def test_calibration_recovers_known_curve_from_imbalanced_samples():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60_000, 1))
    labels = rng.random(60_000) < logistic(2 * features[:, 0] - 1)
    calibration = Calibration.fit(
        features[~labels][:8000], features[labels], labels.mean()
    )
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.08
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(
        spark, [(n, str(n).zfill(10 if n % 2 else 100)) for n in range(200)]
    )
    labels = table(spark, LABELS_SCHEMA, *((n, n % 2) for n in range(200)))
    negatives, positives = sample_labelled_texts(
        docs, labels, "quality", most_rows=30, most_bytes=1000
    )
    assert (len(negatives), len(positives)) == (10, 30)


def test_removes_near_duplicates_from_sample():
    rng = random.Random(0)
    original = generate_text(rng, 300)
    unrelated = generate_text(rng, 300)
    rows = pa.table(
        {
            "text": [
                original,
                replace_random_words(rng, original, 2),
                unrelated,
                original,
                "short",
            ]
        }
    )
    assert without_near_copies(rows)["text"].to_pylist() == [
        original,
        unrelated,
        "short",
    ]


def test_held_out_documents_are_classified(spark, large):
    labels = queries.read_table(spark, large, "labels")
    scored = (
        queries.quality_scores(spark, large).join(labels, "doc_id", "left").toPandas()
    )
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    positive_rates = scored[scored.held_out].groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.1


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.quality_scores, (5, 0)),
        (queries.toxicity_scores, (3, 1)),
        (queries.languages, (3, 1)),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path, query, fold):
    for name, columns in (
        ("labels", ["quality", "toxic"]),
        ("documents", ["lang", "source"]),
    ):
        df = queries.read_table(spark, small, name)
        swapped = df.where(is_held_out(*fold)).toDF(
            *(
                dict(zip(columns, reversed(columns))).get(column, column)
                for column in df.columns
            )
        )
        combined = df.where(~is_held_out(*fold)).unionByName(swapped)
        combined.write.parquet(f"{tmp_path}/{name}.parquet")
    original_scores, swapped_scores = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small, str(tmp_path))
    )
    assert original_scores == pytest.approx(swapped_scores, abs=1e-5)


def test_scores_full_text_and_handles_edge_cases_and_conflicting_columns(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 200) if n % 2 else generate_text(rng, 200, JUNK))
        for n in range(80)
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        *((n, n % 2) for n in [*range(82), 1]),
        (None, 1),
        (3, None),
    )
    training_docs = make_documents(spark, [*rows, rows[0], (80, None), (None, "x")])
    model = fit_quality(with_conflicting_columns(training_docs, "quality"), labels)
    clean_text = generate_text(rng, 200)
    mostly_junk_text = f"{generate_text(rng, 2000)} {generate_text(rng, 200_000, JUNK)}"
    docs = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, clean_text),
            (None, clean_text),
            (3, mostly_junk_text),
        ],
    )
    scored = (
        score_quality(with_conflicting_columns(docs, "score"), model)
        .drop("text")
        .collect()
    )
    null_row, empty_row, clean_row, duplicate_row, junk_row = scored
    assert null_row.score == empty_row.score and null_row.size_difference == 0
    assert clean_row.score == duplicate_row.score > 0.9 and junk_row.score < 0.1
    assert_conflicting_columns_preserved(scored)


def test_identical_texts_produce_non_empty_dictionaries():
    model = QualityModel.fit([b"a" * 50_000] * 4, [b"b"] * 40_000, 0.5, 1 << 17)
    assert model.bad_dictionary and model.good_dictionary


def test_single_class_returns_prior_and_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [(1, "one"), (2, "two")])
    model = fit_quality(docs, table(spark, LABELS_SCHEMA, (1, 1), (2, 1)))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [0.75] * 2
    )
    empty_docs = make_documents(spark, [])
    assert (
        score_quality(
            empty_docs, fit_quality(empty_docs, table(spark, LABELS_SCHEMA))
        ).collect()
        == []
    )

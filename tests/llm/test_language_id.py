"""Tests for language identification using hyperdimensional profiles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.language_id import (
    HypervectorEncoder,
    fit_languages,
    identify_languages,
)

CYRILLIC_SYLLABLES = "ка ло ми не су та"


def test_profile_is_normalized_weighted_sum_of_ngram_hypervectors():
    encoder = HypervectorEncoder(dimension=256, gram_length=3, seed=1)
    letters = "  abab é abab "
    weighted_sum = np.zeros(256)
    for ngram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        vectors = encoder.letter_vectors(np.array([ord(letter) for letter in ngram]))
        rotated = [np.roll(vector, position) for position, vector in enumerate(vectors)]
        weighted_sum += count**0.5 * np.prod(rotated, axis=0)
    profiles = encoder.profiles(pa.array(["other", "12 Abab, É...abaB", "?!"]))
    assert profiles[1] == pytest.approx(
        weighted_sum / np.linalg.norm(weighted_sum), abs=1e-6
    )
    assert not profiles[2].any()


def test_identifies_language_of_held_out_documents(spark, medium):
    labels = queries.read_table(spark, medium, "documents").select("doc_id", "lang")
    result = queries.languages(spark, medium).join(labels, "doc_id").toPandas()
    assert len(result) == labels.count() and result.score.between(0, 1).all()
    assert result.held_out.mean() == pytest.approx(1 / 3, abs=0.05)
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_uses_full_text_and_handles_edge_cases_and_conflicting_columns(spark):
    rng = random.Random(0)
    train_rows = [
        (1, generate_text(rng, 300), "latin"),
        (None, generate_text(rng, 300, CYRILLIC_SYLLABLES), "cyrillic"),
    ]
    train_rows += [
        (2, generate_text(rng, 300, "x y z"), None),
        (3, "123", "digits"),
        (4, None, "none"),
    ]
    model = fit_languages(make_documents(spark, train_rows))
    assert model.languages == ("cyrillic", "latin")
    long_text = (
        f"{generate_text(rng, 2000)} {generate_text(rng, 400_000, CYRILLIC_SYLLABLES)}"
    )
    cases = [(None, "und"), ("", "und"), ("42 + ½", "und"), (long_text, "cyrillic")]
    cases += [("KALO MINE", "latin")] * 2
    docs = make_documents(spark, [(None, *case) for case in cases])
    result = (
        identify_languages(with_conflicting_columns(docs, "score"), model)
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in result] == [language for _, language in cases]
    assert all((row.score == 0) == (row.lang == "und") for row in result)
    assert_conflicting_columns_preserved(result)


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_languages(make_documents(spark, []))
    assert identify_languages(make_documents(spark, [(1, "text")]), model).first()[
        -2:
    ] == ("und", 0.0)
    assert identify_languages(make_documents(spark, []), model).collect() == []

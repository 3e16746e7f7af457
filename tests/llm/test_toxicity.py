"""Tests for the conditional random field (CRF) and toxic span tagging."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table
from tillmark.llm import queries
from tillmark.llm.crf import TokenSequences, Field, marginals
from tillmark.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    fit_toxicity_on_spans,
    score_toxicity,
)

# Synthetic words that stand in for real insults.
INSULTS = ["grobnak", "zwurf", "blörx"]


def enumerate_tag_sequences(
    emissions, transition_weight, has_previous
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible tag sequences and their probabilities."""
    tags = np.array(list(itertools.product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        tags @ emissions
        + transition_weight * (tags[:, :-1] * tags[:, 1:]) @ has_previous[1:]
    )
    return tags, weights / weights.sum()


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    has_previous = np.arange(length) % 5 > 0
    tags, probabilities = enumerate_tag_sequences(emissions, 1.7, has_previous)
    unary, pairwise = marginals(emissions, 1.7, has_previous)
    assert unary == pytest.approx(probabilities @ tags)
    assert pairwise == pytest.approx(probabilities @ (tags[:, :-1] * tags[:, 1:]))


def test_crf_learns_context_dependent_toxicity():
    # Word 1 is always inside a span, and word 2 only where it follows word 1.
    word_ids = np.tile([0, 1, 2, 0, 0, 2, 0, 0], 20)
    in_span = np.tile([False, True, True, False, False, False, False, False], 20)
    sequences = TokenSequences(
        word_ids, np.array([[0], [1], [2]]), np.arange(len(word_ids)) > 0
    )
    probabilities, _ = Field.fit([(sequences, in_span)], n_features=3).marginals(
        sequences
    )
    assert np.abs(probabilities - in_span).max() < 0.1


def test_held_out_documents_are_classified(spark, large):
    labels = queries.read_table(spark, large, "labels")
    scored = (
        queries.toxicity_scores(spark, large).join(labels, "doc_id", "left").toPandas()
    )
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.005


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 60).split() for _ in range(240)]
    for words in texts[::4]:
        for insult in rng.choices(INSULTS, k=3):
            words.insert(rng.randrange(60), insult)
    edge_cases = [(300, None), (None, "x"), (301, "!")]
    docs = make_documents(spark, [*enumerate(map(" ".join, texts)), *edge_cases])
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)]
    label_rows += [(0, 1), (300, 1), (301, 1), (None, 1), (1, None)]
    labels = table(spark, "doc_id long, toxic int", *label_rows)
    return fit_toxicity(with_conflicting_columns(docs, "toxic"), labels)


def test_tags_spans_and_handles_edge_cases_and_conflicting_columns(spark, model):
    toxic_text = "İ 🫘 kalo Grobnak, mine su blörx ZWURF! tari"
    long_text = generate_text(random.Random(1), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        *[(3, toxic_text)] * 2,
        (4, long_text),
        (5, f"{long_text} {toxic_text}"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    scored = score_toxicity(docs, model).collect()
    for row in scored:
        span_texts = [row.text[span.start : span.end] for span in row.spans]
        assert span_texts == (
            ["Grobnak", "blörx ZWURF"] if row.doc_id in (3, 5) else []
        )
        assert row.score > 0.9 if span_texts else row.score < 0.1
    assert_conflicting_columns_preserved(scored)
    non_toxic_rows = drop_toxic(docs, model, 0.7).select("doc_id", "score").collect()
    assert non_toxic_rows == [(doc_id, "mine") for doc_id in (1, 2, None, 4)]


def test_span_labels_distinguish_toxic_words_from_co_occurring_words(spark):
    rng = random.Random(0)
    rows = [
        (200, None, []),
        (201, "zwurf", None),
        (None, "x", [(0, 1)]),
        (202, "", [(0, 9)]),
    ]
    for doc_id in range(120):
        prefix = f"é {generate_text(rng, 30)} "
        insult = rng.choice(INSULTS)
        span = (len(prefix), len(prefix + insult))
        toxic_row = (
            doc_id,
            f"{prefix}{insult} {generate_text(rng, 20)} moderator",
            [span],
        )
        rows.append((doc_id, generate_text(rng, 50), []) if doc_id % 3 else toxic_row)
    schema = "doc_id long, text string, spans array<struct<start:int,end:int>>"
    annotated = with_conflicting_columns(spark.createDataFrame(rows + rows[:9], schema))
    docs = make_documents(
        spark, [(1, "kalo zwurf mine moderator"), (2, "kalo mine moderator")]
    )
    toxic_row, non_toxic_row = score_toxicity(
        docs, fit_toxicity_on_spans(annotated)
    ).collect()
    assert [toxic_row.text[span.start : span.end] for span in toxic_row.spans] == [
        "zwurf"
    ]
    assert toxic_row.score > 0.7 > non_toxic_row.score and non_toxic_row.spans == []
    assert (
        score_toxicity(docs, fit_toxicity_on_spans(annotated.limit(0))).first().score
        == 0.5
    )


def test_empty_labels_give_neutral_score_and_empty_input_returns_no_rows(spark, model):
    untrained_model = fit_toxicity(
        make_documents(spark, []), table(spark, "doc_id long, toxic int")
    )
    assert score_toxicity(
        make_documents(spark, [(1, "zwurf")]), untrained_model
    ).first()[-2:] == (0.5, [])
    assert score_toxicity(make_documents(spark, []), model).collect() == []

"""Tests for suffix arrays and substring deduplication."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    collect_texts_by_id,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.substring_dedup import drop_repeated_passages, remove_repeats
from tillmark.llm.suffix_arrays import longest_previous_factors, sort_suffixes


def results_by_doc_id(rows) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept_bytes)) for row in rows
    }


@settings(deadline=None, database=None)
@given(text=st.text("ab\0é", min_size=6, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    data, depth = text.encode(), 6
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth
    )
    assert [windows[start] for start in suffix_array] == sorted(windows)
    expected = [
        max(
            (len(os.path.commonprefix([windows[pos], prev])) for prev in windows[:pos]),
            default=0,
        )
        for pos in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp, shortest=1).tolist() == expected


def test_query_matches_brute_force(spark, small):
    texts = collect_texts_by_id(queries.read_table(spark, small, "documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeats(
            texts, 200, keep_first=False
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert_rows_equal(queries.repeated_substrings(spark, small), expected)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length, bucket_windows", [(13, 50), (40, 1 << 16)])
def test_removes_frequent_periodic_and_overlapping_repeats(
    spark, keep_first, length, bucket_windows
):
    rng = random.Random(length)
    passage = generate_text(rng, 30, "é ß 日 a b")
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 5)}{passage[: rng.randrange(70)]}{generate_text(rng, 5)}"
        for _ in range(60)
    ]
    texts += ["z" * length, "y" * (length + 1), "xw" * 20_000, passage, passage]
    texts += [
        "0123456789" * 2 + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[:n] for n in (19, 19, 20, 20)
    ]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = remove_repeats(
        make_documents(spark, corpus.items()), length, keep_first, bucket_windows
    )
    assert results_by_doc_id(result.collect()) == brute_force.remove_repeats(
        corpus, length, keep_first
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_cases_and_conflicting_columns(spark, keep_first):
    rng = random.Random(1)
    shared_text, duplicate_text, unique_text, long_text = (
        rng.randbytes(n).hex() for n in (150, 150, 150, 600_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (None, shared_text),
        (3, long_text + shared_text),
        *[(4, duplicate_text)] * 2,
        (4, unique_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "spans", "n_bytes")
    result = remove_repeats(docs, keep_first=keep_first).collect()
    removed_from_first = 0 if keep_first else 300
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 300, 300),
        (3, 1_200_300, removed_from_first),
        (4, 300, 0),
    ]
    actual = [(row.doc_id, row.n_bytes, row.n_removed) for row in result]
    assert_rows_equal(
        actual, [*expected, (4, 300, removed_from_first), (4, 300, removed_from_first)]
    )
    assert all(len(row.kept_bytes) == row.n_bytes - row.n_removed for row in result)
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_cleaned_texts_keep_first_occurrence_and_respect_utf8_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and the two emoji share their leading bytes.
    rows = [
        (1, "é a passage 🫘"),
        (2, "ĩ a passage 🫛"),
        (3, "a passage"),
        (4, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[1]]), "spans", "kept_bytes"
    )
    cleaned = drop_repeated_passages(docs, min_length=8)
    assert cleaned.columns == docs.columns
    expected = [rows[0], (2, "ĩ🫛"), (2, "ĩ🫛"), (3, ""), (4, None), (None, "")]
    assert_rows_equal(cleaned.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(cleaned.collect())
    assert drop_repeated_passages(make_documents(spark, [])).collect() == []

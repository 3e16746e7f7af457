"""Tests for tokenization and best-fit-decreasing sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents,
    generate_text,
    collect_texts_by_id,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from tillmark.llm.tokens import Encoder, read_tokenizer

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "a",
    "Z",
    "é",
    "日",
    "1",
    ".",
    ",",
    "'s",
]
FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = read_tokenizer(request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_contiguous(segments, capacity: int) -> None:
    token_counts = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == token_counts[segment.sequence_id]
        token_counts[segment.sequence_id] += segment.length
    assert all(
        segment.sequence_tokens == token_counts[segment.sequence_id] <= capacity
        for segment in segments
    )


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(capacity=st.integers(1, 40), draws=st.lists(st.integers(0, 1000), max_size=60))
def test_best_fit_decreasing_matches_brute_force(capacity, draws):
    lengths = [draw % capacity + 1 for draw in draws]
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    bin_ids, _ = best_fit_decreasing(lengths, capacity)
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(free_space)


def test_packs_every_token_exactly_once_with_low_padding(spark, small, definition):
    docs = queries.read_table(spark, small, "documents")
    segments = sorted(queries.pack(docs).collect(), key=lambda segment: segment.start)
    tokens_by_doc = defaultdict(list)
    for segment in segments:
        assert segment.start == len(tokens_by_doc[segment.doc_id])
        assert segment.length == min(segment.doc_tokens - segment.start, 2048)
        tokens_by_doc[segment.doc_id] += get_token_ids(segment)
    tokenizer = Tokenizer.from_str(definition)
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 1]
        for n, text in collect_texts_by_id(docs).items()
    }
    assert_contiguous(segments, 2048)
    num_sequences = len({segment.sequence_id for segment in segments})
    assert sum(segment.length for segment in segments) > 0.98 * 2048 * num_sequences


def test_handles_edge_cases_small_pools_and_conflicting_columns(spark, definition):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "ids", "length")
    segments = pack_documents(
        docs, definition, end_id=1, capacity=1000, pool_tokens=1
    ).collect()
    tokenizer = Tokenizer.from_str(definition)
    short_docs = [
        (segment.doc_id, get_token_ids(segment))
        for segment in segments
        if segment.doc_id != 4
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows[:-1]
    ]
    assert sorted(short_docs, key=repr) == sorted(expected, key=repr)
    long_doc_segments = sorted(segment for segment in segments if segment.doc_id == 4)
    assert (
        tokenizer.decode(
            [n for segment in long_doc_segments for n in get_token_ids(segment)][:-1]
        )
        == long_text
    )
    assert_contiguous(segments, 1000)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, definition):
    docs = make_documents(spark, [(1, "a b c d e f"), (2, "a b c")], partitions=1)
    segments = pack_documents(docs, definition, end_id=1, capacity=10)
    sequences = {
        row.doc_ids[0]: get_token_ids(row)
        for row in assemble_sequences(segments, 9).collect()
    }
    assert (len(sequences[1]), sequences[1][6:]) == (10, [1, 9, 9, 9])
    assert sequences[2] == [*sequences[1][:3], 1]


def test_empty_input_returns_no_rows(spark, definition):
    assert (
        pack_documents(make_documents(spark, []), definition, end_id=1).collect() == []
    )

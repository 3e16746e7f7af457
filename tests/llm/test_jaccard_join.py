"""Tests for the signature-tree Jaccard join, blocking and connected components."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    generate_text,
    collect_texts_by_id,
    with_conflicting_columns,
)
from tests.made_up import table
from tillmark.llm import queries
from tillmark.llm.components import connected_components
from tillmark.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from tillmark.llm.shingles import shingle_sets
from tillmark.llm.signature_tree import SignatureJoin


def run_signature_join(
    texts: list[str], threshold: str, shingle_size: int
) -> SignatureJoin:
    sets = list(shingle_sets(pa.array(texts), shingle_size))
    join = SignatureJoin(sets, range(len(sets)), Fraction(threshold))
    join.link_within(range(len(sets)))
    return join


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text("aAbéÉ\xa0\0  \n\x0b", max_size=60), min_size=1, max_size=6)
)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = list(shingle_sets(pa.array(texts), 3))
    unhashed = [brute_force.shingles(text, 3) for text in texts]
    overlaps = [len(np.intersect1d(left, right)) for left in hashed for right in hashed]
    assert overlaps == [len(left & right) for left in unhashed for right in unhashed]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("abcdefghij", max_size=14).map(" ".join), min_size=1, max_size=30
    ),
    threshold=st.sampled_from(["0.3", "0.5", "0.8", "1"]),
)
def test_signature_tree_clusters_match_brute_force(texts, threshold):
    clusters = brute_force.similarity_clusters(
        dict(enumerate(texts)), float(threshold), 1
    )
    assert run_signature_join(texts, threshold, 1).links() == [
        (n, root) for n, _, root in clusters if root != n
    ]


def test_signature_tree_prunes_most_pairs():
    rng = random.Random(0)
    originals = [generate_text(rng, 200) for _ in range(20)]
    join = run_signature_join(
        [replace_random_words(rng, text, 1) for text in originals * 25], "0.8", 5
    )
    assert len(join.links()) == 480
    assert join.pairs_visited < 0.05 * 500 * 499 / 2


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, n) for n in range(200, 300)]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 300), 999]
    ]
    assert_rows_equal(
        connected_components(table(spark, "node long, parent long", *edges)), expected
    )


def test_query_matches_brute_force(spark, medium):
    texts = collect_texts_by_id(queries.read_table(spark, medium, "documents"))
    assert_rows_equal(
        queries.near_copy_classes(spark, medium), brute_force.similarity_clusters(texts)
    )


@pytest.mark.parametrize("threshold, slice_documents", [(0.8, 16), (0.5, 256)])
def test_handles_large_clusters_boilerplate_and_threshold_boundaries(
    spark, threshold, slice_documents
):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 1004)
    texts = [replace_random_words(rng, base_text, rng.randrange(7)) for _ in range(150)]
    texts += [
        replace_random_words(rng, base_text, 4),
        replace_random_words(rng, base_text, 5),
    ] * 40
    texts += [f"{generate_text(rng, rng.randrange(40))} {footer}" for _ in range(80)]
    texts += [generate_text(rng, rng.randrange(9), "a") for _ in range(60)]
    for overlap in (799, 800, 499, 500):
        words = replace_random_words(rng, long_text, 1004).split()
        texts += [" ".join(words), " ".join(words[: overlap + 4])]
    corpus = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    docs = make_documents(spark, corpus.items())
    clusters = similarity_classes(docs, threshold, 5, slice_documents)
    assert_rows_equal(clusters, brute_force.similarity_clusters(corpus, threshold))
    pairs, _ = find_similar_pairs(docs, threshold, 5, slice_documents)
    assert sorted(pairs.collect()) == brute_force.similar_pairs(corpus, threshold)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(200_004)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "One two"),
        (4, "one  TWO"),
        (4, "one two"),
    ]
    rows += [
        (5, "one\ttwo"),
        (5, "other"),
        (6, "other"),
        (8, long_text),
        (7, f"{long_text} more"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "component_id")
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (None, 1, None),
        (8, 200_000, 7),
        (7, 200_001, 7),
    ]
    assert_rows_equal(
        similarity_classes(docs), [*expected, *((n, 1, 4) for n in (4, 4, 5, 5, 6))]
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert_rows_equal(
        [[row.doc_id] for row in deduplicated], zip([1, 2, 3, None, 4, 7])
    )
    assert_conflicting_columns_preserved(deduplicated)
    pairs, members = find_similar_pairs(docs)
    assert_rows_equal(pairs, [(4, 5, 1.0), (7, 8, 200_000 / 200_001)])
    self_mappings = [(doc_id, doc_id) for doc_id in (1, 3, None, 4, 4, 5, 5, 7, 8)]
    assert_rows_equal(members, [*self_mappings, (2, 1), (6, 5)])


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []
    assert [df.collect() for df in find_similar_pairs(make_documents(spark, []))] == [
        [],
        [],
    ]

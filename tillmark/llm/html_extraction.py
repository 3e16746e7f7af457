"""Main text extraction from HTML, using boosted trees over DOM nodes and hierarchical decoding."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import is_sampled
from tillmark.llm.batches import annotate
from tillmark.llm.boosting import BoostedTrees
from tillmark.llm.dom import DomForest
from tillmark.llm.dom_features import TreeAggregator, extract_node_features
from tillmark.llm.frames import checkpoint_and_release_shuffles, text_or_empty
from tillmark.llm.layouts import RandomLayouts, labels_from_markup
from tillmark.llm.training import collect_within_byte_limit

_NUM_RANDOM_LAYOUTS = 800


def fit_extractor(
    pages: DataFrame, sample_rows: int = 300, sample_bytes: int = 4 << 20
) -> BoostedTrees:
    """Train a main text node classifier on at most ``sample_rows`` pages and ``sample_bytes``.

    No labels are required (see ``layouts``). With empty input, only random layouts are used.
    """
    sample_fraction = min(2 * sample_rows / max(pages.count(), 1), 1.0)
    sample_df = (
        pages.select(text_or_empty("html").alias("text"))
        .withColumn("drawn", F.xxhash64("text"))
        .where(is_sampled(F.col("drawn"), sample_fraction))
        .distinct()
        .orderBy("drawn")
        .limit(sample_rows)
    )
    return fit_extractor_on_sample(
        collect_within_byte_limit(
            checkpoint_and_release_shuffles(sample_df), sample_bytes
        )["text"].to_pylist()
    )


def fit_extractor_on_sample(sample: Sequence[str]) -> BoostedTrees:
    """Fit the model on the sampled pages and on their articles embedded in random layouts."""
    forest = _parse_pages(sample or [""])
    tree = TreeAggregator(forest)
    has_main_text, is_labelled = labels_from_markup(forest, tree)
    articles = [
        text.split("\n") for text in _assemble_page_texts(forest, has_main_text) if text
    ]
    synthetic = RandomLayouts(articles, _NUM_RANDOM_LAYOUTS)
    synthetic_tree = TreeAggregator(synthetic.forest)
    is_main_text = np.bincount(synthetic.main_text, minlength=len(synthetic.forest))
    features = [
        extract_node_features(forest, tree)[:, is_labelled],
        extract_node_features(synthetic.forest, synthetic_tree),
    ]
    labels = [
        has_main_text[is_labelled],
        synthetic_tree.over_subtrees(is_main_text) > 0,
    ]
    return BoostedTrees.fit(np.hstack(features), np.concatenate(labels))


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add ``text``: the article from each row's full ``html``, without markup or boilerplate.

    Character references are decoded. ASCII whitespace is collapsed and trimmed within each block.
    Blocks are joined with newlines in document order, and a ``<br>`` also ends a block.

    A null or empty page, or one without main text, yields an empty string. Rows are processed
    independently, without a shuffle. Empty input returns an empty result.
    """

    def extract(html_pages: pa.Array) -> list[pa.Array]:
        return [
            pa.array(extract_text_batch(html_pages.to_pylist(), model), pa.string())
        ]

    return annotate(pages, "text string", lambda: extract, carry, column="html")


def extract_text_batch(html_pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a batch."""
    forest = _parse_pages(html_pages)
    tree = TreeAggregator(forest)
    return _assemble_page_texts(
        forest, decode(tree, model.log_odds(extract_node_features(forest, tree)))
    )


def decode(tree: TreeAggregator, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which no node is kept without its parent.

    A bottom-up pass scores each node as its log odds plus its children's positive scores. A
    top-down pass keeps a node if its score is positive and its parent is kept.
    """
    scores = log_odds.copy()
    for level in reversed(tree.levels):
        np.add.at(scores, tree.parents[level], np.maximum(scores[level], 0))
    return tree.over_ancestors(scores <= 0) == 0


def _parse_pages(html_pages: Sequence[str]) -> DomForest:
    forest = DomForest()
    for page in html_pages:
        forest.add_page(page)
    return forest


def _assemble_page_texts(forest: DomForest, keep_mask: np.ndarray) -> list[str]:
    texts = [
        text if keep else "" for text, keep in zip(forest.texts, keep_mask.tolist())
    ]
    ends = [*forest.roots[1:], len(forest)]
    return [
        "\n".join(filter(None, texts[root:end]))
        for root, end in zip(forest.roots, ends)
    ]

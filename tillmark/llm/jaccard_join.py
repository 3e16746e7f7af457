"""An exact Jaccard self-join on word shingles, using signature trees.

``blocking`` assigns documents to blocks so that every similar pair shares one. Each block is joined
by dual traversal of a signature tree, and yields a spanning forest instead of all pairs. A block
too large for one task takes two passes. The first slices it at random, twice, which connects a
large cluster of near-duplicates in linear time. The second drops exact duplicates and compares
every pair of slices, except where both belong to the block's largest cluster.

``find_similar_pairs`` returns the pairs themselves. It uses the same blocks and trees, in one pass.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillmark.llm.batches import slice_batches, rebatch_by_key
from tillmark.llm.blocking import assign_blocks
from tillmark.llm.components import connected_components
from tillmark.llm.exact_dedup import mark_exact_duplicates
from tillmark.llm.frames import (
    columns_as_struct,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_group_aggregates,
)
from tillmark.llm.shingles import shingle_sets
from tillmark.llm.signature_tree import PairJoin, SignatureJoin

# Slice capacity is measured in shingles, and each document counts as at least this many.
_MIN_LOAD = 2000


def similarity_classes(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, docs_per_slice: int = 256
) -> DataFrame:
    """Cluster documents and return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents match if the Jaccard similarity of their ``shingle_sets`` reaches the threshold.
    A cluster is a connected component, identified by its smallest id. Shingles are compared by
    64-bit hash. ``docs_per_slice`` roughly caps the documents per tree and does not affect results.

    A text without words has no shingles and matches nothing. A row with a null id matches nothing
    and has a null ``component_id``. Rows with the same id have separate shingle sets but share a
    cluster. Empty input returns an empty result.
    """
    exact_threshold = _validate_and_parse_threshold(threshold, width)
    slice_capacity = docs_per_slice * _MIN_LOAD
    shingle_counts, memberships, candidates = _assign_documents_to_blocks(
        docs, width, exact_threshold, slice_capacity
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _join_tiles(SignatureJoin, tiles, candidates, width, exact_threshold)

    clusters = connected_components(find_edges(_build_random_slice_tiles(memberships)))
    oversized_blocks = memberships.where(F.col("slices") > 1)
    if not oversized_blocks.isEmpty():
        extra_edges = find_edges(
            _build_slice_pair_tiles(
                _deduplicate_memberships_by_text(
                    oversized_blocks, clusters, candidates
                ),
                slice_capacity,
            )
        )
        clusters = connected_components(clusters.unionByName(extra_edges))
    return shingle_counts.join(clusters, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("parent", "id").alias("component_id"),
    )


class SimilarPairs(NamedTuple):
    """Matching ``pairs`` of distinct texts, and the ``members`` that share each text."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, docs_per_slice: int = 256
) -> SimilarPairs:
    """Return all pairs of distinct texts that match as defined in ``similarity_classes``.

    ``members`` maps each row's ``doc_id`` to its canonical ``text_id``: the smallest id with the
    same text. ``pairs`` has a ``text_id``, a larger ``other_text_id`` and their ``similarity``.
    The pair count is quadratic in the size of a group of mutually similar texts. The work is
    spread over tasks, but ``similarity_classes`` is much cheaper for deduplication.

    A text without words, or with only null ids, appears in no pair. An id with several texts uses
    the highest similarity among them. Empty input returns an empty result.
    """
    exact_threshold = _validate_and_parse_threshold(threshold, width)
    slice_capacity = docs_per_slice * _MIN_LOAD
    marked_df = mark_exact_duplicates(docs.select("doc_id", "text"))
    marked_df = checkpoint_and_release_shuffles(
        marked_df.withColumn("text", F.when(F.col("kept"), F.col("text")))
    )
    _, memberships, candidates = _assign_documents_to_blocks(
        marked_df.where("kept"), width, exact_threshold, slice_capacity
    )
    slice_id = F.pmod(F.xxhash64("id"), "slices")
    tiles = _replicate_to_tiles(
        memberships.withColumn("known", F.col("id")), slice_id, F.col("slices")
    )
    pairs = (
        _join_tiles(PairJoin, tiles, candidates, width, exact_threshold)
        .groupBy(F.col("parent").alias("text_id"), F.col("node").alias("other_text_id"))
        .agg(F.max("similarity").alias("similarity"))
    )
    return SimilarPairs(
        pairs, marked_df.select("doc_id", F.col("keep_id").alias("text_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` cluster, with all columns.

    Among rows with the same id, one with the smallest text is kept. All null-id rows are kept.
    """
    duplicate_ids = (
        similarity_classes(docs, threshold, width)
        .where(F.col("component_id") < F.col("doc_id"))
        .select("doc_id")
    )
    packed_df = docs.select("doc_id", columns_as_struct(docs, ()))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    canonical_df = packed_df.where(F.isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated_df = (
        canonical_df.withColumn("place", row_number)
        .where(F.col("place") == 1)
        .drop("place")
    )
    return deduplicated_df.unionByName(packed_df.where(F.isnull("doc_id"))).select(
        "row.*"
    )


def _validate_and_parse_threshold(threshold: float, width: int) -> Fraction:
    """Validate the arguments and convert the threshold's decimal form to an exact fraction."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must lie above 0 and up to 1, and width must be positive"
        )
    return Fraction(str(threshold))


def _assign_documents_to_blocks(
    docs: DataFrame, width: int, threshold: Fraction, slice_capacity: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle counts, block memberships, and the texts of the block members."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    shingle_counts, blocks = assign_blocks(texts, width, threshold)
    memberships = checkpoint_and_release_shuffles(
        _build_block_memberships(
            checkpoint_and_release_shuffles(blocks), slice_capacity
        )
    )
    # Use a shuffle hash join, since a sort-merge join would have to sort all texts.
    candidate_ids = memberships.select("id").distinct().hint("shuffle_hash")
    return (
        shingle_counts,
        memberships,
        checkpoint_and_release_shuffles(
            texts.join(candidate_ids, "id", "left_semi").distinct()
        ),
    )


def _build_block_memberships(blocks: DataFrame, slice_capacity: int) -> DataFrame:
    """Return one row per document and non-singleton block, with the block's ``slices`` count."""
    memberships = blocks.select(
        "id",
        F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load"),
        F.explode("blocks").alias("block"),
    )
    aggregates = {
        "members": F.count("*"),
        "slices": F.ceil(F.sum("load") / slice_capacity),
    }
    return with_group_aggregates(memberships, ["block"], aggregates, ["id"]).where(
        F.col("members") > 1
    )


def _build_random_slice_tiles(memberships: DataFrame) -> DataFrame:
    """Build one tile per small block. Slice large blocks randomly twice, with a tile per slice."""
    slicing_rounds = F.sequence(F.lit(0), F.when(F.col("slices") > 1, 1).otherwise(0))
    slice_id = F.pmod(F.xxhash64("block", "slicing", "id"), "slices")
    return memberships.withColumn("slicing", F.explode(slicing_rounds)).select(
        "id",
        F.col("id").alias("known"),
        F.xxhash64("block", "slicing", slice_id).alias("tile"),
        F.lit(0).alias("side"),
    )


def _deduplicate_memberships_by_text(
    memberships: DataFrame, clusters: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add the ``known`` cluster id and deduplicate identical texts, which have the same matches."""
    return checkpoint_and_release_shuffles(
        memberships.join(texts.select("id", F.sha2("text", 256).alias("digest")), "id")
        .join(clusters, F.col("id") == F.col("node"), "left")
        .groupBy("block", F.coalesce("parent", "id").alias("known"), "digest")
        .agg(F.min("id").alias("id"), F.max("load").alias("load"))
        .drop("digest")
    )


def _build_slice_pair_tiles(memberships: DataFrame, slice_capacity: int) -> DataFrame:
    """Build a tile for each pair of slices in a block that could still connect two clusters."""
    memberships = checkpoint_and_release_shuffles(
        with_group_aggregates(
            memberships, ["block", "known"], {"size": F.sum("load")}, ["id"]
        )
    )
    aggregates = {"largest": F.max(F.struct("size", "known")), "total": F.sum("load")}
    largest_cluster_slices = F.ceil(F.col("largest.size") / slice_capacity)
    remaining_slices = F.ceil((F.col("total") - F.col("largest.size")) / slice_capacity)
    in_largest_cluster = F.col("known") == F.col("largest.known")

    def assign_slice(num_slices: Column) -> Column:
        return F.pmod(F.xxhash64("id"), num_slices)

    slice_id = F.when(
        in_largest_cluster, remaining_slices + assign_slice(largest_cluster_slices)
    ).otherwise(assign_slice(remaining_slices))
    num_target_slices = remaining_slices + F.when(in_largest_cluster, 0).otherwise(
        largest_cluster_slices
    )
    multi_cluster_blocks = with_group_aggregates(
        memberships, ["block"], aggregates, ["id"]
    ).where(remaining_slices > 0)
    return _replicate_to_tiles(multi_cluster_blocks, slice_id, num_target_slices)


def _replicate_to_tiles(
    memberships: DataFrame, slice_id: Column, num_target_slices: Column
) -> DataFrame:
    """Copy each row to the tiles pairing its slice with its block's first ``num_target_slices``."""
    return (
        memberships.withColumn("own", slice_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_target_slices - 1)))
        .select(
            "id",
            "known",
            F.xxhash64(
                "block", F.least("own", "other"), F.greatest("own", "other")
            ).alias("tile"),
            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        )
    )


def _join_tiles(
    join_cls: type[SignatureJoin],
    tiles: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Find edges between ``known`` clusters per tile: within side 0, and between sides -1 and 1."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            shingle_iter = (
                shingles
                for chunk in slice_batches([batch])
                for shingles in shingle_sets(chunk["text"], width)
            )
            cluster_ids = batch["known"].to_pylist()
            sides = batch["side"].to_pylist()
            _, tile_starts = np.unique(batch["tile"].to_numpy(), return_index=True)
            edges = []
            for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)]):
                indices_by_side = {-1: [], 0: [], 1: []}
                for index, side in enumerate(sides[start:end]):
                    indices_by_side[side].append(index)
                tile_sets = [next(shingle_iter) for _ in range(start, end)]
                join = join_cls(tile_sets, cluster_ids[start:end], threshold)
                join.link_within(indices_by_side[0])
                join.link_between(indices_by_side[-1], indices_by_side[1])
                edges += join.links()
            yield pa.RecordBatch.from_struct_array(pa.array(edges, join_cls.LINK))

    return (
        tiles.join(texts, "id")
        .select("tile", "side", "known", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join_partition, from_arrow_type(join_cls.LINK))
    )

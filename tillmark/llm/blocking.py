"""Blocking for near-duplicate detection: every pair of similar documents shares a block.

This is a two-pass prefix filter with no false negatives. Under any fixed shingle order, sets that
overlap by a fraction t have their first k shared shingles among the first (1 - t) * size + k of
each. Every document emits postings for this extended prefix, and the postings are counted across
the corpus. A document can then prune its k - 1 most frequent postings, because the rarest of k
shared shingles is not among them. This drops boilerplate and chance matches at any corpus size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.draws import is_sampled, seeded_hash
from tillmark.llm.batches import lengths_to_offsets, slice_batches
from tillmark.llm.frames import checkpoint_and_release_shuffles
from tillmark.llm.shingles import shingle_sets

# Shingles that are frequent in a sample sort last. The sample affects performance, not results.
_DOCUMENT_SAMPLE_SIZE = 4000
_MIN_SAMPLE_DOC_FREQ = 3
_MAX_COMMON_SHINGLES = 200_000
_FILTER_SIZE = 1 << 22

_POSTINGS_SCHEMA = (
    "id long, shingle long, sampled long, leader long, n_shingles long, spare long"
)


def assign_blocks(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` for each input row, and ``blocks`` for each candidate ``id``.

    A shingle's block key is the smallest document ID known to contain it, so the many shingles
    shared by near-duplicates collapse into a few blocks.
    """
    common_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, shingle_size)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _ShingleOrder(*common_shingles.value)
        for batch in slice_batches(batches):
            yield _build_postings(batch, order, shingle_size, threshold)

    # Common shingles do not need counting, so salt them to avoid partition skew.
    is_common = F.col("sampled") > 0
    shingle_window = Window.partitionBy("shingle", F.when(is_common, F.col("id")))
    postings = checkpoint_and_release_shuffles(
        texts.withColumn("row_hash", F.xxhash64("id", "text"))
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .withColumns(
            {
                "holders": F.when(~is_common, F.count("*").over(shingle_window)),
                "leader": F.coalesce("leader", F.min("id").over(shingle_window)),
            }
        )
        .where((F.col("holders") > 1) | is_common | F.isnotnull("n_shingles"))
    )
    posting = F.struct("sampled", "holders", "shingle", "leader")
    posting_or_null = F.when(F.isnull("n_shingles"), posting)
    n_required = F.size("shared") - F.col("spare").cast("int")
    blocks = (
        postings.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set(posting_or_null)).alias("shared"),
            F.min("spare").alias("spare"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .where(n_required > 0)
        .select(
            "id",
            "n_shingles",
            F.array_distinct(F.slice("shared.leader", 1, n_required)),
        )
        .toDF("id", "n_shingles", "blocks")
    )
    return postings.where(F.isnotnull("n_shingles")).select("id", "n_shingles"), blocks


def _find_common_shingles(
    texts: DataFrame, shingle_size: int
) -> tuple[np.ndarray, ...]:
    """Return a bounded sample's frequent shingles, sorted, with document counts and minimum IDs."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_shingles = list(shingle_sets(batch["text"], shingle_size))
            ids = np.repeat(
                batch["id"].to_numpy(), [len(shingles) for shingles in doc_shingles]
            )
            yield pa.record_batch({"id": ids, "shingle": np.concatenate(doc_shingles)})

    fraction = _DOCUMENT_SAMPLE_SIZE / max(texts.count(), _DOCUMENT_SAMPLE_SIZE)
    common_shingles = (
        texts.where(
            F.isnotnull("id") & is_sampled(seeded_hash(0, "shingles", ["id"]), fraction)
        )
        .mapInArrow(explode_shingles, "id long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("sampled"), F.min("id").alias("leader"))
        .where(F.col("sampled") >= _MIN_SAMPLE_DOC_FREQ)
        .orderBy(F.desc("sampled"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return tuple(column.to_numpy() for column in common_shingles.columns)


class _ShingleOrder:
    """Global shingle order: rare shingles by hash, then common ones by ascending frequency."""

    def __init__(
        self, shingles: np.ndarray, sampled: np.ndarray, min_doc_ids: np.ndarray
    ):
        self._shingles = shingles
        self._may_be_common = np.zeros(_FILTER_SIZE, bool)
        self._may_be_common[shingles & (_FILTER_SIZE - 1)] = True
        self.sampled = np.append(sampled, 0)
        self.leaders = np.append(min_doc_ids, 0)

    def prefix(
        self, shingles: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted set's prefix and its indices into the common shingles (-1 if rare)."""
        indices = np.full(len(shingles), -1)
        candidates = np.flatnonzero(self._may_be_common[shingles & (_FILTER_SIZE - 1)])
        if not len(candidates):
            return shingles[:length], indices[:length]
        found = np.searchsorted(self._shingles, shingles[candidates]) % len(
            self._shingles
        )
        indices[candidates] = np.where(
            self._shingles[found] == shingles[candidates], found, -1
        )
        prefix_order = np.argsort(self.sampled[indices], kind="stable")[:length]
        return shingles[prefix_order], indices[prefix_order]


def _prefix_extension(size: int) -> int:
    """Return the extra prefix length beyond the minimum. Must be non-decreasing in ``size``."""
    return size // 20 + 8


def _build_postings(
    batch: pa.RecordBatch, order: _ShingleOrder, shingle_size: int, threshold: Fraction
) -> pa.RecordBatch:
    """Build each text's header row (shingle and prunable counts) and one row per posting."""
    shingles = []
    indices = []
    lengths = []
    sizes = []
    prunable_counts = []
    row_hashes = batch["row_hash"].to_numpy()
    has_id = batch["id"].is_valid().to_pylist()
    for row, shingle_set in enumerate(shingle_sets(batch["text"], shingle_size)):
        min_overlap = -(
            -len(shingle_set) * threshold.numerator // threshold.denominator
        )
        prefix_length = (
            len(shingle_set) - min_overlap + 1 + _prefix_extension(len(shingle_set))
        )
        prefix, prefix_indices = order.prefix(
            shingle_set, prefix_length if has_id[row] else 0
        )
        shingles += [row_hashes[row : row + 1], prefix]
        indices += [[-1], prefix_indices]
        lengths.append(len(prefix) + 1)
        sizes.append(len(shingle_set))
        prunable_counts.append(
            max(min(_prefix_extension(min_overlap), min_overlap - 1), 0)
        )
    rows = np.repeat(np.arange(len(batch)), lengths)
    indices = np.concatenate(indices)
    is_posting = np.ones(len(rows), bool)
    is_posting[lengths_to_offsets(lengths)[:-1]] = False
    return pa.record_batch(
        {
            "id": batch["id"].take(rows),
            "shingle": np.concatenate(shingles),
            "sampled": order.sampled[indices],
            "leader": pa.array(order.leaders[indices], mask=indices < 0),
            "n_shingles": pa.array(np.array(sizes)[rows], mask=is_posting),
            "spare": pa.array(np.array(prunable_counts)[rows], mask=is_posting),
        }
    )

"""Fold assignment, training data sampling and probability calibration for corpus classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import seeded_hash
from tillmark.llm.batches import slice_batches
from tillmark.llm.frames import checkpoint_and_release_shuffles, text_or_empty
from tillmark.llm.shingles import shingle_sets

_SKETCH_SHINGLES = 16


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def smoothed_positive_rate(labels: DataFrame, label_col: str) -> float:
    """Return the fraction of positive labels, with Laplace smoothing so it is never 0 or 1."""
    label = F.col(label_col).cast("int")
    num_positives, num_negatives = labels.agg(
        F.count_if(label == 1), F.count_if(label == 0)
    ).first()
    return (num_positives + 1) / (num_positives + num_negatives + 2)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int, most_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Return only the ``text`` column of each sample from ``sample_labelled_rows``."""
    samples = sample_labelled_rows(docs, labels, label_col, most_rows, most_bytes)
    return tuple(table["text"].combine_chunks() for table in samples)


def sample_labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    most_rows: int,
    most_bytes: int,
    carry: Sequence[str] = (),
) -> tuple[pa.Table, pa.Table]:
    """Sample whole texts labelled 0 and 1, up to ``most_rows`` and ``most_bytes`` per class.

    Ids are sampled by hash from ``labels``, so the corpus is scanned once and never shuffled. Null
    ids, null labels and empty texts are excluded. Ids are deduplicated, keeping the highest label.
    Near-duplicate texts are also dropped, as they would be treated as independent examples.
    """
    valid_labels = (
        labels.where(F.isnotnull("doc_id") & F.col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .withColumn("drawn", seeded_hash(0, "training", ["doc_id"]))
    )
    negatives, positives = (
        valid_labels.where(F.col("label") == value).orderBy("drawn").limit(most_rows)
        for value in (0, 1)
    )
    sampled_docs = checkpoint_and_release_shuffles(
        docs.select(
            "doc_id", F.struct(text_or_empty().alias("text"), *carry).alias("row")
        )
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("drawn", "label")
        .agg(F.max("row").alias("row"))
        .select("drawn", "label", "row.*")
    )
    samples = (
        collect_within_byte_limit(
            sampled_docs.where(sampled_docs.label == value), most_bytes
        )
        for value in (0, 1)
    )
    return tuple(map(without_near_copies, samples))


def without_near_copies(rows: pa.Table) -> pa.Table:
    """Drop near-duplicates: rows with over half of their bottom-k shingle sketch already seen."""
    seen: set[int] = set()
    is_new = []
    for batch in slice_batches(rows.to_batches()):
        for shingles in shingle_sets(batch["text"], width=5):
            sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
            is_new.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return rows.filter(pa.array(is_new, pa.bool_()))


def collect_within_byte_limit(sampled_docs: DataFrame, most_bytes: int) -> pa.Table:
    """Collect rows in ``drawn`` order, skipping empty texts and those over the remaining budget.

    The input must have a bounded row count, since every text's size is collected to the driver.
    """
    key_literals, remaining_bytes = [], most_bytes
    for sample_key, size in sorted(
        sampled_docs.select("drawn", F.octet_length("text")).collect()
    ):
        if 0 < size <= remaining_bytes:
            key_literals.append(f"{sample_key}L")
            remaining_bytes -= size
    # Parsing a single SQL IN list is much faster than building thousands of literal columns.
    return (
        sampled_docs.where(f"drawn IN ({', '.join(key_literals) or 'NULL'})")
        .toArrow()
        .sort_by("drawn")
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps raw scores (one row per text) to probabilities."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def constant(cls, probability: float) -> "Calibration":
        """Return a calibration that always predicts ``probability``, for a model with no signal."""
        return cls(np.zeros(1), float(np.log(probability / (1 - probability))))

    @classmethod
    def fit(
        cls, negatives: np.ndarray, positives: np.ndarray, prior: float
    ) -> "Calibration":
        """Fit Platt scaling, weighting the two classes to match the positive rate ``prior``.

        Targets are smoothed, so the slopes stay finite even if the classes are perfectly separable.
        """
        class_sizes = np.array([len(negatives), len(positives)])
        inputs = np.column_stack(
            [np.concatenate([negatives, positives]), np.ones(class_sizes.sum())]
        )
        targets = np.repeat(
            [1 / (class_sizes[0] + 2), (class_sizes[1] + 1) / (class_sizes[1] + 2)],
            class_sizes,
        )
        weights = np.repeat(np.array([1 - prior, prior]) / class_sizes, class_sizes)
        damping = 1e-12 * np.eye(inputs.shape[1])

        def loss(coefs: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)
            )

        coefs = np.zeros(inputs.shape[1])
        for _ in range(100):
            probs = logistic(inputs @ coefs)
            hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + damping
            step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
            while loss(coefs + step) > loss(coefs):
                step /= 2
            coefs += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(coefs[:-1], float(coefs[-1]))

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return logistic((raw_scores * self.slopes).sum(axis=1) + self.intercept)

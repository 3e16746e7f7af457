"""Classify document quality using compression dictionaries trained on good and bad text.

The normalised difference of the two compressed sizes is calibrated into a probability. Repetitive
text compresses well without either dictionary, so the calibration also uses the compression ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillmark.llm.batches import annotate
from tillmark.llm.training import (
    Calibration,
    sample_labelled_texts,
    smoothed_positive_rate,
)

# Compress in chunks, or a long text would mostly match its own content instead of the dictionary.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
# Training needs several times the dictionary size in text. With less, the raw text is used instead.
_TRAINING_FACTOR = 4


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    if sum(map(len, chunks)) < _TRAINING_FACTOR * size:
        return b"".join(chunks)[:size]
    return zstandard.train_dictionary(
        size, chunks, k=128, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


class CompressionScorer:
    """Computes compression features using the bad-text and good-text dictionaries."""

    def __init__(self, bad_dictionary: bytes, good_dictionary: bytes):
        self._compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in (bad_dictionary, good_dictionary)
        ]

    def __call__(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's size difference and the square root of its compression ratio.

        The difference is (bad size - good size) / (bad size + good size). The ratio is the good
        size over the uncompressed size, capped at 1. Both are 0 for an empty text.
        """
        sizes = np.zeros((2, len(texts)))
        for index, chunks in enumerate(map(_split_into_chunks, texts)):
            for label, compressor in enumerate(self._compressors):
                sizes[label, index] = sum(map(len, map(compressor.compress, chunks)))
        difference = (sizes[0] - sizes[1]) / np.maximum(sizes.sum(axis=0), 1)
        ratio = np.minimum(sizes[1] / np.maximum([len(text) for text in texts], 1), 1)
        return np.column_stack([difference, np.sqrt(ratio)])


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the calibration that maps compression features to a probability."""

    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        bad: Sequence[bytes],
        good: Sequence[bytes],
        prior: float,
        dictionary_bytes: int,
    ) -> "QualityModel":
        """Train both dictionaries and fit the calibration on out-of-fold features."""
        if not bad or not good:
            return cls(b"", b"", Calibration.constant(prior))
        # Use the same size and type for both dictionaries to avoid bias towards the larger one.
        min_class_bytes = min(sum(map(len, texts)) for texts in (bad, good))
        size = min(
            dictionary_bytes, max(min_class_bytes // _TRAINING_FACTOR, 4 * _CHUNK_BYTES)
        )
        features: tuple[list, list] = ([], [])
        for fold in range(_NUM_FOLDS):
            train_sets = (
                [text for index, text in enumerate(texts) if index % _NUM_FOLDS != fold]
                for texts in (bad, good)
            )
            scorer = CompressionScorer(
                *(_train_dictionary(texts, size) for texts in train_sets)
            )
            for class_features, texts in zip(features, (bad, good)):
                class_features.extend(scorer(texts[fold::_NUM_FOLDS]))
        calibration = Calibration.fit(*map(np.array, features), prior)
        return cls(
            _train_dictionary(bad, size), _train_dictionary(good, size), calibration
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 1 << 17,
) -> QualityModel:
    """Fit a quality model on documents that ``labels`` marks 1 (good) or 0 (bad).

    Training uses at most ``sample_rows`` texts and ``sample_bytes`` per class, with the positive
    rate over all labels as the prior. If either class has no text, every score equals the prior,
    which is 0.5 when there are no labels.
    """
    sample = sample_labelled_texts(docs, labels, label, sample_rows, sample_bytes)
    bad, good = (texts.cast(pa.binary()).to_pylist() for texts in sample)
    return QualityModel.fit(
        bad, good, smoothed_positive_rate(labels, label), dictionary_bytes
    )


def score_quality(
    docs: DataFrame, model: QualityModel, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and its ``size_difference``.

    Null or empty text is scored with a size difference and compression ratio of 0. Each score
    depends only on the row's text, so no shuffle is needed. Empty input produces empty output.
    """

    def make_batch_scorer():
        scorer = CompressionScorer(model.bad_dictionary, model.good_dictionary)

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            features = scorer(texts.cast(pa.binary()).to_pylist())
            return [pa.array(model.calibration(features)), pa.array(features[:, 0])]

        return score_batch

    return annotate(
        docs, "score double, size_difference double", make_batch_scorer, carry
    )

"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar (+1/-1) vector. An n-gram vector binds (multiplies) its letter
vectors, each rotated by its position. A text vector bundles (sums) its n-gram vectors, and a
language vector bundles its text vectors. Each text is assigned the language with the highest
cosine similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import SLICE_BYTES, annotate, slice_batches
from tillmark.llm.frames import text_or_empty
from tillmark.llm.hashing import combine, window_hashes
from tillmark.llm.letters import all_characters, lower_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_NGRAMS_PER_STEP = 1024
_SPACE_CODE_POINT = ord(" ")


class HypervectorEncoder:
    """Encodes texts as hypervectors. Letter vectors are hashed, so no fixed alphabet is needed."""

    def __init__(self, dimension: int, gram_length: int, seed: int):
        self._dimension = dimension
        self._gram_length = gram_length
        self._seed = seed
        self._is_letter = np.char.isalpha(all_characters())

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no letters.

        Each run of non-letters collapses to one space. An n-gram is weighted by the square root of
        its count, so that a frequent word cannot dominate. Very long texts are counted in chunks
        of about a million letters.
        """
        letters, text_ids = self._letters(texts)
        vectors = np.zeros((len(texts), self._dimension), np.float32)
        chunk_size = SLICE_BYTES + self._gram_length * len(texts)
        for start in range(0, len(letters) - self._gram_length + 1, chunk_size):
            chunk = slice(start, start + chunk_size + self._gram_length - 1)
            self._add_grams(vectors, letters[chunk], text_ids[chunk])
        vectors[
            np.bincount(text_ids[letters != _SPACE_CODE_POINT], minlength=len(texts))
            == 0
        ] = 0
        return _l2_normalise(vectors)

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return letters and spaces with their text ids. Pad each text to at least one n-gram."""
        code_points, offsets = lower_code_points(texts)
        is_letter = self._is_letter[code_points]
        follows_letter = np.concatenate([[False], is_letter])
        follows_letter[offsets] = False
        keep_indices = np.flatnonzero(is_letter | follows_letter[:-1])
        offsets = np.searchsorted(keep_indices, offsets)
        pad_positions = np.concatenate(
            [np.repeat(offsets[:-1], self._gram_length - 1), offsets[1:]]
        )
        letters = np.insert(
            np.where(is_letter, code_points, _SPACE_CODE_POINT)[keep_indices],
            pad_positions,
            _SPACE_CODE_POINT,
        )
        lengths = np.diff(offsets) + self._gram_length
        return letters, np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

    def _add_grams(
        self, vectors: np.ndarray, letters: np.ndarray, text_ids: np.ndarray
    ) -> None:
        ngrams = pa.array(window_hashes(letters, self._gram_length)).dictionary_encode()
        ngram_ids = ngrams.indices.to_numpy().astype(np.int64)
        ngram_starts = np.empty(len(ngrams.dictionary), np.int64)
        ngram_starts[ngram_ids] = np.arange(len(ngram_ids))
        start_text_ids = text_ids[: len(ngram_ids)]
        in_one_text = start_text_ids == text_ids[self._gram_length - 1 :]
        pair_keys = (ngram_ids * len(vectors) + start_text_ids)[in_one_text]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        pair_ngram_ids, pair_text_ids = np.divmod(pair_keys, len(vectors))
        for offset in range(0, len(ngram_starts), _NGRAMS_PER_STEP):
            starts = ngram_starts[offset : offset + _NGRAMS_PER_STEP]
            chunk = slice(
                *np.searchsorted(pair_ngram_ids, [offset, offset + len(starts)])
            )
            weights = np.zeros((len(vectors), len(starts)), np.float32)
            weights[pair_text_ids[chunk], pair_ngram_ids[chunk] - offset] = np.sqrt(
                counts[chunk]
            )
            vectors += weights @ self._bind(letters, starts)

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the vectors of the n-grams at the given start positions."""
        ngram_vectors = np.ones((len(starts), self._dimension), np.int8)
        for position in range(self._gram_length):
            alphabet, letter_ids = np.unique(
                letters[starts + position], return_inverse=True
            )
            ngram_vectors *= np.roll(self.letter_vectors(alphabet), position, axis=1)[
                letter_ids
            ]
        return ngram_vectors.astype(np.float32)

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return the pseudorandom bipolar vector for each code point."""
        num_words = self._dimension // 64
        counters = code_points.astype(np.uint64)[:, None] * num_words + np.arange(
            num_words, dtype=np.uint64
        )
        bits = combine(combine(counters, np.uint64(self._seed)), counters)
        return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A unit prototype vector per language, and the encoder settings used to build them."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    gram_length: int
    seed: int


def fit_languages(
    docs: DataFrame, dimension: int = 2048, gram_length: int = 3, seed: int = 0
) -> LanguageModel:
    """Fit a prototype for each ``lang`` over all rows. Each task emits one sum per language.

    Rows with a null language or no letters are ignored; duplicate rows are each counted.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if dimension < 64 or dimension % 64 or gram_length < 1:
        raise ValueError("dimension must be a multiple of 64, and gram_length positive")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = HypervectorEncoder(dimension, gram_length, seed)
        sums: dict[str, np.ndarray] = {}
        for chunk in slice_batches(batches):
            for language, profile in zip(
                chunk["lang"].to_pylist(), encoder.profiles(chunk["text"])
            ):
                if profile.any():
                    sums[language] = sums.get(language, np.float64(0)) + profile
        for language, total in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimension,
                    "axis": np.arange(dimension),
                    "total": total,
                }
            )

    language_rows = (
        docs.where(F.isnotnull("lang"))
        .select(
            F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        )
        .mapInArrow(sum_profiles, "lang string, axis long, total double")
        .groupBy("lang", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in language_rows], np.float32).reshape(
        -1, dimension
    )
    return LanguageModel(
        tuple(row.lang for row in language_rows),
        _l2_normalise(vectors),
        gram_length,
        seed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, its cosine similarity clipped at 0.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically by language. Each prediction depends only on the
    row's text. Empty input returns an empty result.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    encoder_args = (model.prototypes.shape[1], model.gram_length, model.seed)
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def make_predictor():
        encoder = HypervectorEncoder(*encoder_args)

        def predict(texts: pa.Array) -> list[pa.Array]:
            profiles = encoder.profiles(texts)
            undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
            similarities = np.column_stack(
                [profiles @ prototypes.value.T, undetermined_scores]
            )
            scores = np.minimum(similarities[:, :-1].max(axis=1, initial=0), 1)
            return [
                pa.array(labels[similarities.argmax(axis=1)], pa.string()),
                pa.array(scores),
            ]

        return predict

    return annotate(docs, "lang_pred string, score double", make_predictor, carry)

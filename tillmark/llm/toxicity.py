"""Toxic span detection with a linear-chain conditional random field (CRF).

The CRF is trained on token labels, taken from annotated spans or inferred from document labels by
``cues``. Forward-backward gives each token's probability of being toxic. Runs of high-probability
tokens form the toxic spans, and a document is scored from its top-k token probabilities,
regardless of their position in the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import annotate, find_runs, slice_batches
from tillmark.llm.crf import Field
from tillmark.llm.cues import find_cues
from tillmark.llm.frames import columns_as_struct
from tillmark.llm.letters import all_characters
from tillmark.llm.training import (
    Calibration,
    sample_labelled_rows,
    sample_labelled_texts,
    smoothed_positive_rate,
)
from tillmark.llm.words import NO_FEATURE, TokenizedTexts

_ADDED_SCHEMA = (
    "score double, spans array<struct<start:int,end:int,probability:double>>"
)
_TRAINING_BATCH_BYTES = 1 << 18
_MIN_TRAINING_BATCHES = 6
_TOP_K_TOKENS = 3
_NUM_FOLDS = 3

# Maps each batch of texts to a boolean mask of its toxic tokens.
TokenLabels = Mapping[TokenizedTexts, np.ndarray]


@dataclass(frozen=True)
class Tagger:
    """CRF tagger restricted to the features observed on toxic tokens during training."""

    features: pa.Array
    field: Field

    @classmethod
    def fit(
        cls, labelled_batches: Sequence[tuple[TokenizedTexts, np.ndarray]]
    ) -> "Tagger":
        """Train on batches of texts, each paired with a boolean mask of its toxic tokens."""
        toxic_features = [
            batch.features[batch.spellings[labels]].ravel()
            for batch, labels in labelled_batches
        ]
        features = np.unique(np.concatenate([np.zeros(0, np.uint64), *toxic_features]))
        features = pa.array(features[features != NO_FEATURE])
        crf_batches = [
            (batch.chains(features), labels) for batch, labels in labelled_batches
        ]
        return cls(features, Field.fit(crf_batches, len(features)))

    @classmethod
    def fit_documents(
        cls,
        clean: Sequence[TokenizedTexts],
        toxic: Sequence[TokenizedTexts],
        token_labels: TokenLabels | None = None,
    ) -> "Tagger":
        """Train on clean and toxic texts, inferring ``token_labels`` from cues if not provided."""
        token_labels = token_labels or _label_tokens_from_cues(
            toxic, find_cues(clean, toxic)
        )
        labelled_clean = [
            (batch, np.zeros(len(batch.spellings), bool)) for batch in clean
        ]
        return cls.fit(
            labelled_clean + [(batch, token_labels[batch]) for batch in toxic]
        )

    def chances(self, batch: TokenizedTexts) -> np.ndarray:
        """Return each token's marginal probability of being toxic."""
        return self.field.marginals(batch.chains(self.features))[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and the calibration that maps top-k token probabilities to a document score."""

    tagger: Tagger
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        clean_texts: pa.Array,
        toxic_texts: pa.Array,
        prior: float,
        spans: list | None = None,
    ) -> "ToxicityModel":
        """Train the tagger on all texts and fit the calibration on out-of-fold predictions."""
        batches_by_class = [
            _build_training_batches(texts) for texts in (clean_texts, toxic_texts)
        ]
        if not all(batches_by_class):
            return cls(Tagger.fit([]), Calibration.constant(prior))
        token_labels = spans and _label_tokens_from_spans(batches_by_class[1], spans)
        # Seed each class with one extreme score to keep the curve increasing on small samples.
        scores_by_class = ([[0]], [[_TOP_K_TOKENS]])
        for fold in range(_NUM_FOLDS):
            train_batches = (
                [b for i, b in enumerate(batches) if i % _NUM_FOLDS != fold]
                for batches in batches_by_class
            )
            tagger = Tagger.fit_documents(*train_batches, token_labels)
            for scores, batches in zip(scores_by_class, batches_by_class):
                for batch in batches[fold::_NUM_FOLDS]:
                    scores.extend(_top_probability_sums(batch, tagger.chances(batch)))
        calibration = Calibration.fit(*map(np.array, scores_by_class), prior)
        return cls(Tagger.fit_documents(*batches_by_class, token_labels), calibration)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_rows: int = 3000,
    sample_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Train a model on documents labelled 1 (toxic) or 0 (clean) in ``labels``.

    Training uses at most ``sample_rows`` texts and ``sample_bytes`` bytes per class, while the
    class prior is computed from all labels. If either class has no text, every score equals the
    prior, which is 0.5 when there are no labels.
    """
    sample = sample_labelled_texts(docs, labels, label_col, sample_rows, sample_bytes)
    return ToxicityModel.fit(*sample, smoothed_positive_rate(labels, label_col))


def fit_toxicity_on_spans(
    docs: DataFrame, sample_rows: int = 3000, sample_bytes: int = 4 << 20
) -> ToxicityModel:
    """Train a model on documents annotated with toxic ``spans`` in the ``score_toxicity`` format.

    A token is toxic if it overlaps a span. An empty list means the text is clean, and null means it
    is unlabelled. Sample limits apply as in ``fit_toxicity``.
    """
    has_spans = F.when(F.isnotnull("spans"), F.size("spans") > 0)
    labels = docs.select("doc_id", has_spans.alias("toxic"))
    clean, toxic = sample_labelled_rows(
        docs, labels, "toxic", sample_rows, sample_bytes, carry=["spans"]
    )
    texts = (table["text"].combine_chunks() for table in (clean, toxic))
    return ToxicityModel.fit(
        *texts, smoothed_positive_rate(labels, "toxic"), toxic["spans"].to_pylist()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its toxic ``spans``.

    Each span holds the code-point offsets ``start`` and ``end`` (exclusive) of a run of tokens with
    probability above 0.5, and their mean ``probability``. A null or empty text has no spans and is
    scored like a text without toxic words. Each row is scored independently on its full text,
    without a shuffle. Empty input returns an empty DataFrame.
    """

    def make_scorer():
        is_word_character = np.char.isalnum(all_characters())

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            batch = TokenizedTexts(texts, is_word_character)
            token_probs = model.tagger.chances(batch)
            return [
                pa.array(model.calibration(_top_probability_sums(batch, token_probs))),
                _toxic_spans(batch, token_probs),
            ]

        return score_batch

    return annotate(docs, _ADDED_SCHEMA, make_scorer, carry)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving the input columns."""
    scored = score_toxicity(
        docs.select("text", columns_as_struct(docs, ())), model, carry=["row"]
    )
    return scored.where(scored.score < threshold).select("row.*")


def _build_training_batches(texts: pa.Array) -> list[TokenizedTexts]:
    is_word_character = np.char.isalnum(all_characters())
    max_rows = max(len(texts) // _MIN_TRAINING_BATCHES, 1)
    batches = slice_batches(
        [pa.record_batch({"text": texts})], _TRAINING_BATCH_BYTES, max_rows
    )
    return [TokenizedTexts(batch["text"], is_word_character) for batch in batches]


def _label_tokens_from_cues(
    batches: Sequence[TokenizedTexts], cues: pa.Array
) -> TokenLabels:
    return {
        batch: (batch.places_in(cues) >= 0).any(axis=1)[batch.spellings]
        for batch in batches
    }


def _label_tokens_from_spans(
    batches: Sequence[TokenizedTexts], spans: list
) -> TokenLabels:
    """Label tokens that overlap a span. ``spans`` holds one list per text, in batch order."""
    token_labels, spans_iter = {}, iter(spans)
    for batch in batches:
        span_mask = np.zeros(batch.text_bounds[-1], bool)
        for text_mask in np.split(span_mask, batch.text_bounds[1:-1]):
            for span in filter(None, next(spans_iter) or ()):
                text_mask[span["start"] : span["end"]] = True
        prefix_sums = np.append(0, np.cumsum(span_mask))
        token_labels[batch] = prefix_sums[batch.ends] > prefix_sums[batch.starts]
    return token_labels


def _top_probability_sums(batch: TokenizedTexts, token_probs: np.ndarray) -> np.ndarray:
    """Sum each text's top-k token probabilities. A sum over all tokens would grow with length."""
    probs_by_text = np.split(token_probs, batch.bounds[1:-1])
    return np.array(
        [[np.sort(probs)[-_TOP_K_TOKENS:].sum()] for probs in probs_by_text]
    )


def _toxic_spans(batch: TokenizedTexts, token_probs: np.ndarray) -> pa.Array:
    run_starts, run_ends = find_runs(token_probs > 0.5, batch.bounds)
    text_start = batch.text_bounds[
        np.searchsorted(batch.bounds, run_starts, "right") - 1
    ]
    mean_probs = [
        token_probs[start:end].mean() for start, end in zip(run_starts, run_ends)
    ]
    fields = {
        "start": pa.array(batch.starts[run_starts] - text_start, pa.int32()),
        "end": pa.array(batch.ends[run_ends - 1] - text_start, pa.int32()),
        "probability": pa.array(mean_probs, pa.float64()),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(run_starts, batch.bounds).astype(np.int32), spans
    )

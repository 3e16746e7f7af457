"""Infer which tokens make a document toxic from document-level labels alone.

A *cue* is a word or prefix that is significantly over-represented in toxic documents. Cues that
appear in no clean document are selected first. The rest are selected greedily, each scored on the
toxic documents that earlier cues do not explain.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillmark.llm.words import NO_FEATURE, TokenizedTexts

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 8.0
_MIN_DOC_FREQ = 2
# Significance threshold, allowing for multiple testing of about ten thousand candidates.
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
# A document is explained once this many of its distinct words match a cue.
_EXPLAINING_WORDS = 3


def find_cues(
    clean: Sequence[TokenizedTexts], toxic: Sequence[TokenizedTexts]
) -> pa.Array:
    """Return the features that indicate toxic tokens, or an empty array if either input is empty."""
    if not clean or not toxic:
        return pa.array([], pa.uint64())
    features, toxic_doc_freq, _ = _count_features(toxic)
    is_frequent = (toxic_doc_freq >= _MIN_DOC_FREQ) & (features != NO_FEATURE)
    features = features[is_frequent]
    toxic_doc_freq = toxic_doc_freq[is_frequent]
    clean_doc_freq, clean_counts = _lookup_feature_counts(features, clean)
    has_min_lift = toxic_doc_freq * sum(
        map(len, clean)
    ) >= _MIN_LIFT * clean_doc_freq * sum(map(len, toxic))
    candidates = pa.array(features[has_min_lift], pa.uint64())
    clean_total = sum(len(_distinct_doc_word_pairs(words)[0]) for words in clean)
    return candidates.take(
        _select_cues(toxic, candidates, clean_counts[has_min_lift], clean_total)
    )


def _distinct_doc_word_pairs(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document, word) index pairs as two parallel arrays."""
    vocab_size = max(len(words.features), 1)
    pairs, _ = np.unique(
        words.text_numbers() * vocab_size + words.spellings, return_counts=True
    )
    return np.divmod(pairs, vocab_size)


def _count_batch_features(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, inverse = np.unique(words.features, return_inverse=True)
    doc_idx, word_idx = _distinct_doc_word_pairs(words)
    feature_idx = inverse.reshape(words.features.shape)[word_idx]
    pairs, _ = np.unique(
        feature_idx * len(words) + doc_idx[:, None], return_counts=True
    )
    return features, np.bincount(pairs // len(words)), np.bincount(feature_idx.ravel())


def _count_features(
    batches: Sequence[TokenizedTexts],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted features with their document frequencies and (document, word) pair counts."""
    features, doc_freq, counts = map(
        np.concatenate, zip(*map(_count_batch_features, batches))
    )
    features, inverse = np.unique(features, return_inverse=True)
    return features, np.bincount(inverse, doc_freq), np.bincount(inverse, counts)


def _lookup_feature_counts(
    features: np.ndarray, batches: Sequence[TokenizedTexts]
) -> np.ndarray:
    """Return document frequencies and (document, word) pair counts for sorted ``features``."""
    counts = np.zeros((2, len(features)))
    for batch_features, *batch_counts in map(
        _count_batch_features, batches if len(features) else []
    ):
        indices = np.searchsorted(features, batch_features) % len(features)
        is_match = features[indices] == batch_features
        counts[:, indices[is_match]] += np.array(batch_counts)[:, is_match]
    return counts


def _select_cues(
    toxic: Sequence[TokenizedTexts],
    candidates: pa.Array,
    clean_counts: np.ndarray,
    clean_total: int,
) -> pa.Array:
    """Select cues greedily and return their indices in ``candidates``."""
    doc_ids, matches, doc_sizes = [], [], []
    for words in toxic:
        doc_idx, word_idx = _distinct_doc_word_pairs(words)
        indices = words.places_in(candidates)[word_idx]
        has_candidate = (indices >= 0).any(axis=1)
        doc_ids.append(doc_idx[has_candidate] + sum(map(len, doc_sizes)))
        matches.append(indices[has_candidate])
        doc_sizes.append(np.bincount(doc_idx, minlength=len(words)))
    doc_ids, matches, doc_sizes = map(np.concatenate, (doc_ids, matches, doc_sizes))
    cue_word_counts = np.zeros(len(doc_sizes), np.int64)
    selected = []
    while len(doc_ids):
        row, slot = np.nonzero(matches >= 0)
        candidate_idx = matches[row, slot].astype(np.int64)
        pairs, _ = np.unique(
            candidate_idx * len(doc_sizes) + doc_ids[row], return_counts=True
        )
        doc_freq = np.bincount(pairs // len(doc_sizes), minlength=len(candidates))
        unexplained_counts = np.bincount(candidate_idx, minlength=len(candidates))
        unexplained_total = doc_sizes[cue_word_counts < _EXPLAINING_WORDS].sum()
        base_rate = unexplained_total / (unexplained_total + clean_total + 1)
        scores = _log_likelihood_ratio(unexplained_counts, clean_counts, base_rate) * (
            doc_freq >= _MIN_DOC_FREQ
        )
        if scores.max() < _MIN_LOG_LIKELIHOOD_RATIO:
            break
        toxic_only = np.flatnonzero(
            (scores >= _MIN_LOG_LIKELIHOOD_RATIO) & (clean_counts == 0)
        )
        new_cues = toxic_only if len(toxic_only) and not selected else [scores.argmax()]
        selected.extend(new_cues)
        has_cue = np.isin(matches, new_cues).any(axis=1)
        cue_word_counts += np.bincount(doc_ids[has_cue], minlength=len(doc_sizes))
        is_unexplained = ~has_cue & (cue_word_counts[doc_ids] < _EXPLAINING_WORDS)
        doc_ids = doc_ids[is_unexplained]
        matches = matches[is_unexplained]
    return pa.array(selected, pa.int64())


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio for the toxic rate exceeding ``base_rate``."""
    observed = np.clip(toxic / np.maximum(toxic + clean, 1), base_rate, 1 - 1e-12)
    return toxic * np.log(observed / base_rate) + clean * np.log(
        (1 - observed) / (1 - base_rate)
    )

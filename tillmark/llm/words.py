"""Word tokenization with offsets and hashed features for sequence tagging."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    find_runs,
)
from tillmark.llm.crf import TokenSequences
from tillmark.llm.hashing import combine, span_hashes
from tillmark.llm.letters import lower_code_points

NO_FEATURE = 0
_PREFIX_LENGTHS = range(3, 10)
_BYTES_PER_CODE_POINT = 4


class TokenizedTexts:
    """A batch of texts tokenized into runs of word characters.

    ``starts`` and ``ends`` hold each token's offsets into the concatenated code points, and
    ``spellings`` holds its index in the batch's lowercased vocabulary. ``features`` has one row per
    vocabulary entry.
    """

    def __init__(self, texts: pa.Array, is_word_character: np.ndarray):
        code_points, self.text_bounds = lower_code_points(texts)
        word_mask = is_word_character[code_points]
        self.starts, self.ends = (
            offsets.astype(np.int32)
            for offsets in find_runs(word_mask, self.text_bounds)
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        tokens = to_binary_array(
            code_points[word_mask],
            _BYTES_PER_CODE_POINT * lengths_to_offsets(self.ends - self.starts),
        )
        encoded = tokens.dictionary_encode()
        self.spellings = encoded.indices.to_numpy()
        self.features = _hash_features(encoded.dictionary)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def places_in(self, known_features: pa.Array) -> np.ndarray:
        """Map ``features`` to indices into ``known_features``, using -1 for unknown features."""
        indices = pc.index_in(self.features.ravel(), known_features)
        return indices.fill_null(-1).to_numpy().reshape(self.features.shape)

    def chains(self, known_features: pa.Array) -> TokenSequences:
        """Build one CRF token sequence per text, using only ``known_features``."""
        has_previous = np.ones(len(self.spellings) + 1, bool)
        has_previous[self.bounds] = False
        return TokenSequences(
            self.spellings, self.places_in(known_features), has_previous[:-1]
        )


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes, using ``NO_FEATURE`` where the word is too short."""
    data, offsets = flatten_to_bytes(vocabulary)
    code_points = np.append(data.view("<u4"), np.zeros(_PREFIX_LENGTHS.stop, np.uint32))
    starts = offsets[:-1] // _BYTES_PER_CODE_POINT
    lengths = np.diff(offsets) // _BYTES_PER_CODE_POINT
    columns = [span_hashes(data, offsets[:-1], offsets[1:])]
    prefix_hashes = np.ones(len(vocabulary), np.uint64)
    for length in range(1, _PREFIX_LENGTHS.stop):
        prefix_hashes = combine(prefix_hashes, code_points[starts + length - 1])
        if length in _PREFIX_LENGTHS:
            columns.append(np.where(lengths >= length, prefix_hashes, NO_FEATURE))
    return np.column_stack(columns)

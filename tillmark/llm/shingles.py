"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.batches import flatten_to_bytes, find_runs
from tillmark.llm.hashing import combine, span_hashes, window_hashes


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = find_runs(~is_space, offsets)
    word_hashes = span_hashes(data, starts, ends)
    shingles = window_hashes(word_hashes, width).view(np.int64)
    word_offsets = np.searchsorted(starts, offsets).tolist()
    for start, end in zip(word_offsets, word_offsets[1:]):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            text_hash = window_hashes(word_hashes[start:end], end - start)
            yield combine(text_hash, np.uint64(end - start)).view(np.int64)

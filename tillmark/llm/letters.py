"""Convert texts to arrays of lower-case code points."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.batches import lengths_to_offsets


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated lower-case code points and text offsets (unchanged by lower-casing)."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in lowered])

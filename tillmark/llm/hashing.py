"""Vectorised 64-bit hashes of words and of sliding windows."""

import numpy as np

# Odd multipliers with well-mixed bits, as published for the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def combine(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash an ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN_RATIO_64
    mixed += second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = combine(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) // 8
        first_chunks = np.cumsum(chunk_counts) - chunk_counts
        span_ids = np.repeat(long_spans, chunk_counts)
        offsets = 8 * (
            np.arange(len(span_ids)) - np.repeat(first_chunks, chunk_counts) + 1
        )
        chunks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        tail_hashes = np.add.reduceat(
            combine(combine(chunks, _GOLDEN_RATIO_64), offsets.astype(np.uint64)),
            first_chunks,
        )
        hashes[long_spans] = combine(hashes[long_spans], tail_hashes)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    return _reduce_windows_by_doubling(
        values.astype(np.uint64, copy=False), width, combine
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows_by_doubling(values, width, np.minimum)


def _reduce_windows_by_doubling(values: np.ndarray, width: int, merge) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values

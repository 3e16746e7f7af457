"""Pack documents into training sequences using best-fit decreasing bin packing."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    slice_batches,
)
from tillmark.llm.frames import text_or_empty
from tillmark.llm.tokens import ID_BYTES, Encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " sequence_tokens long, ids binary"
)
_SEQUENCE_BITS = 33
_PIECES_PER_BATCH = 1024
# Larger batches have a smaller fraction of distinct words to encode.
_ENCODED_BYTES = 8 << 20


class OpenBinIndex:
    """A segment tree of open bins, indexed by remaining capacity.

    Each leaf counts the bins with exactly that remaining capacity. Inner nodes sum their children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._by_room.setdefault(remaining, []).append(bin_id)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its id and remaining capacity, or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._by_room[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based bin id and offset in that bin. Ties keep input order."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBinIndex(capacity), 0
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, remaining = open_bins.take_tightest(lengths[piece]) or (
            num_bins,
            capacity,
        )
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[piece], offsets[piece] = bin_id, capacity - remaining
        if remaining > lengths[piece]:
            open_bins.put(bin_id, remaining - lengths[piece])
    return bin_ids, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` file, and ``end_id`` is appended to each
    document. Only documents longer than a sequence are split, into full-length pieces and a
    remainder that is packed like a short document.

    The output has one row per piece, with its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``offset`` within the ``sequence_tokens`` of its ``sequence_id``,
    and its token ``ids`` as little-endian 32-bit integers. ``padding`` fills the sequence to
    capacity, unless its length is a power of two and can be batched without padding.

    No shuffle is needed: each task packs its own partition in pools of about ``pool_tokens`` and
    emits each sequence's pieces contiguously. Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed
    too, which preserves the copies made by source mixing. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _iter_token_pools(batches, Encoder(tokenizer), end_id, pool_tokens):
            pieces = _pack_pool(*pool, capacity, next_sequence_id)
            sequence_ids = pieces["sequence_id"].to_numpy()
            next_sequence_id = int(sequence_ids.max()) + 1
            order = np.lexsort((pieces["offset"].to_numpy(), sequence_ids))
            for start in range(0, len(order), _PIECES_PER_BATCH):
                yield pieces.take(order[start : start + _PIECES_PER_BATCH])

    seq_len = F.col("sequence_tokens")
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
        .withColumn(
            "padding",
            F.when(F.bit_count(seq_len) == 1, 0).otherwise(capacity - seq_len),
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Materialise ``pieces`` first: a retried task that reads its rows in a different order packs
    them differently.
    """
    all_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded_bytes = (ID_BYTES * (F.col("sequence_tokens") + F.col("padding"))).cast(
        "int"
    )
    return (
        pieces.groupBy("sequence_id", "sequence_tokens", "padding")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            "sequence_tokens",
            F.rpad(
                all_ids, padded_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield pools of documents as (document ids, token counts, concatenated token ids)."""
    doc_ids, lengths, tokens = [], [], []
    for batch in slice_batches(batches, _ENCODED_BYTES, most_rows=1 << 16):
        if sum(map(len, tokens)) >= pool_tokens:
            yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
                tokens
            )
            doc_ids, lengths, tokens = [], [], []
        ids, offsets = encoder.encode(batch["text"])
        doc_ids.append(pa.array(batch["doc_id"].to_pylist(), pa.int64()))
        lengths.append(np.diff(offsets) + 1)
        tokens.append(np.insert(ids, offsets[1:], end_id))
    if tokens:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)


def _pack_pool(
    doc_ids: pa.Array,
    doc_tokens: np.ndarray,
    ids: np.ndarray,
    capacity: int,
    first_sequence: int,
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    bin_ids, offsets = best_fit_decreasing(lengths.tolist(), capacity)
    # Bins are opened in decreasing order of piece length. Renumber them by the input position of
    # their first piece so that shuffled input stays shuffled.
    sequence_numbers = np.argsort(bin_ids[offsets == 0])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_numbers[bin_ids] + first_sequence,
            "offset": offsets,
            "sequence_tokens": np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids],
            "ids": to_binary_array(
                ids.view(np.uint8), ID_BYTES * lengths_to_offsets(lengths)
            ),
        }
    )

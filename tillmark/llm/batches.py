"""Utilities for processing Arrow batches in slices that bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.llm.frames import columns_as_struct, text_or_empty

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    most_bytes: int = SLICE_BYTES,
    most_rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` byte size and row count. An oversized row gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            limit = (end_offsets[start - 1] if start else 0) + most_bytes
            n_rows = int(
                np.clip(
                    np.searchsorted(end_offsets, limit, "right") - start, 1, most_rows
                )
            )
            yield batch.slice(start, n_rows)
            start += n_rows


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal True runs, split at ``offsets``."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[:-1] & mask[1:]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def annotate(
    docs: DataFrame,
    annotation_ddl: str,
    annotator_factory: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    keep_cols: Sequence[str] | None = None,
    column: str = "text",
) -> DataFrame:
    """Add columns computed from a text column, without a shuffle.

    ``annotation_ddl`` is the schema of the new columns. Each task calls ``annotator_factory`` once
    to get the function that computes them from a slice of texts. ``keep_cols`` lists the input
    columns to pass through (all by default).
    """
    fields = StructType.fromDDL(annotation_ddl)
    row = (
        columns_as_struct(docs, fields.names)
        if keep_cols is None
        else F.struct(*keep_cols).alias("row")
    )
    inputs = docs.select(row, text_or_empty(column).alias("text"))
    schema = StructType([inputs.schema["row"], *fields])

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotator = annotator_factory()
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["row"], *annotator(batch["text"])], names=schema.names
            )

    return inputs.mapInArrow(annotate_batches, schema).select("row.*", *fields.names)

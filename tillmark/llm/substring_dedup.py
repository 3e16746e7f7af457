"""Exact substring deduplication using distributed suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum
hash of its short substrings, so equal windows share an anchor, as do most adjacent windows. A
*segment* is a run of windows with the same anchor. The suffix array is partitioned by anchor:

1. Split each text into segments. Drop those whose anchor occurs only once, as they cannot match.
2. Deduplicate identical segments, so that only the first occurrence is sorted.
3. Sort the suffixes of each anchor. The longest-previous-factor array identifies those with an
   earlier match. Computing it on negated positions identifies those with a later match.
4. Split an anchor with too many suffixes for one task into several buckets. The first occurrences
   within each bucket are then repartitioned by a hash of the full window and sorted again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    concat_ranges,
    find_runs,
    slice_batches,
    rebatch_by_key,
)
from tillmark.llm.frames import (
    columns_as_struct,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_group_aggregates,
)
from tillmark.llm.hashing import window_hashes, window_minima
from tillmark.llm.suffix_arrays import longest_previous_factors, sort_suffixes

_ADDED_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept_bytes binary"
# Documents are keyed by id plus a hash of the text, since ids may not be unique.
_DOCUMENT_KEY = ["id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_RUNS_SCHEMA = "id long, variant long, start int, windows int"
_SEGMENTS_SCHEMA = (
    f"{_RUNS_SCHEMA}, anchor long, digest long, recurs boolean, is_witness boolean"
)
_SEGMENT_TEXT_SCHEMA = f"{_RUNS_SCHEMA}, bucket long, text binary"

_MAX_ID = 2**63 - 1
_WINDOWS_PER_CHUNK = 1 << 14
_WINDOWS_PER_BLOCK = 1 << 14


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    bucket_windows: int = 1 << 16,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches are found in the original input, never cross a
    document boundary, and may overlap each other. With ``keep_first``, a substring is a duplicate
    only if it also occurs earlier by ``doc_id`` and offset; otherwise all occurrences are removed.
    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (end-exclusive) and
    ``kept_bytes``, which may contain partial characters. ``bucket_windows`` is the approximate
    maximum number of suffixes sorted together and does not affect the result.

    Nothing is removed from null, empty or too short texts. Null ids sort last, and ties on id are
    broken by text hash. Rows with the same id and text are duplicates of each other, but neither
    counts as earlier. Empty input returns an empty DataFrame.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be positive, not {min_length}")
    added_schema = StructType.fromDDL(_ADDED_SCHEMA)
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("variant"),
        columns_as_struct(docs, added_schema.names),
    )
    text = text_or_empty("row.text").cast("binary").alias("text")
    texts = keyed_docs.select(*_DOCUMENT_KEY, text)
    repeated_spans = _find_repeated_spans(texts, min_length, keep_first, bucket_windows)
    docs_with_spans = keyed_docs.join(repeated_spans, _DOCUMENT_KEY, "left").select(
        "row", text, F.coalesce("spans", F.array()).alias("spans")
    )
    num_removed = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.end - span.start
    )
    added_columns = {
        "n_bytes": F.length("text").cast("long"),
        "n_removed": num_removed.cast("long"),
        "kept_bytes": _bytes_outside_spans(F.col("text"), F.col("spans")),
    }
    return docs_with_spans.withColumns(added_columns).select(
        "row.*", *added_schema.names
    )


def drop_repeated_passages(
    docs: DataFrame, min_length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, keeping all rows and columns.

    Characters only partially covered by a span are preserved, so the text remains valid UTF-8. A
    null text stays null, and a fully duplicated text becomes empty.
    """
    docs_with_spans = remove_repeats(
        docs.select("doc_id", "text", columns_as_struct(docs, ())),
        min_length,
        keep_first,
    )
    text = F.col("text").cast("binary")
    cleaned_text = _bytes_outside_spans(
        text, _align_spans_to_characters(text, F.col("spans"))
    ).cast("string")
    row = F.col("row").withField("text", F.when(F.isnotnull("text"), cleaned_text))
    return docs_with_spans.select(row.alias("row")).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, min_length: int, keep_first: bool, bucket_windows: int
) -> DataFrame:
    """Return the ``spans`` to remove from each document, omitting documents that have none."""
    segments = checkpoint_and_release_shuffles(_find_shared_segments(texts, min_length))
    distinct_segments = checkpoint_and_release_shuffles(
        _deduplicate_segments(segments, bucket_windows)
    )
    segment_texts = checkpoint_and_release_shuffles(
        _with_segment_text(distinct_segments, texts, min_length)
    )
    matched_runs = _find_matched_runs(segment_texts, min_length, keep_first)
    retained_segments = (
        distinct_segments
        if keep_first
        else distinct_segments.where(F.col("copies") == 1)
    )
    duplicate_runs = segments.join(
        retained_segments, _POSITION_KEY, "left_anti"
    ).select(*_POSITION_KEY, "windows")
    return checkpoint_and_release_shuffles(
        _merge_covered_spans(matched_runs.unionByName(duplicate_runs), min_length)
    )


def _find_shared_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus.

    An anchor that repeats within an input batch is already known to be shared. Only one
    representative segment (``is_witness``) is shuffled to the anchor's partition; the rest are
    salted to avoid skew. The input is sorted so that task retries pick the same representatives.
    """

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, most_bytes=1 << 24, most_rows=1 << 14):
            yield from _iter_segments(batch, min_length)

    salt = F.when(F.col("is_witness"), 0).otherwise(
        F.hash(*_POSITION_KEY, F.spark_partition_id())
    )
    occurrences = F.count("*").over(Window.partitionBy("anchor", salt))
    return (
        texts.sortWithinPartitions(*_DOCUMENT_KEY)
        .mapInArrow(segment_partition, _SEGMENTS_SCHEMA)
        .withColumn("is_shared", F.col("recurs") | (occurrences > 1))
        .where("is_shared")
        .select(*_POSITION_KEY, "windows", "anchor", "digest")
    )


def _iter_segments(batch: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Segment a batch of texts, using overlapping chunks to bound memory and segment length."""
    chunk_segments = []
    for row, text in enumerate(batch["text"].to_pylist()):
        for offset in range(0, len(text) - min_length + 1, _WINDOWS_PER_CHUNK):
            chunk = text[offset : offset + _WINDOWS_PER_CHUNK + min_length - 1]
            starts, *other_columns = _segment_chunk(chunk, min_length)
            chunk_segments.append(
                (np.full(len(starts), row), starts + offset, *other_columns)
            )
    if not chunk_segments:
        return
    row_indices, starts, window_counts, anchors, digests, anchor_repeats = map(
        np.concatenate, zip(*chunk_segments)
    )
    _, first_indices, inverse, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    yield pa.record_batch(
        {
            **_run_columns(batch, row_indices, starts, window_counts),
            "anchor": anchors.view(np.int64),
            "digest": digests.view(np.int64),
            "recurs": anchor_repeats | (counts[inverse] > 1),
            "is_witness": first_indices[inverse] == np.arange(len(row_indices)),
        }
    )


def _segment_chunk(chunk: bytes, min_length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count, anchor, digest and repeated-anchor flag."""
    anchor_length = max(min_length // 4, 1)
    hashes = window_hashes(np.frombuffer(chunk, np.uint8), anchor_length)
    # Pack the offset into the low 32 bits, so the minimum also locates the leftmost minimum hash.
    offset_mask = np.uint64(0xFFFFFFFF)
    packed_hashes = (hashes & ~offset_mask) | np.arange(len(hashes), dtype=np.uint64)
    minima = window_minima(packed_hashes, min_length - anchor_length + 1)
    minimum_changes = _run_starts(minima)
    anchors = hashes[minima[minimum_changes] & offset_mask]
    anchor_changes = _run_starts(anchors)
    bounds = np.append(minimum_changes[anchor_changes], len(minima))
    offsets = bounds.tolist()
    digests = [
        xxhash.xxh3_64_intdigest(chunk[start : end + min_length - 1])
        for start, end in zip(offsets, offsets[1:])
    ]
    anchor_repeats = (
        np.append(anchor_changes[1:], len(minimum_changes)) - anchor_changes > 1
    )
    starts = bounds[:-1]
    return (
        starts,
        bounds[1:] - starts,
        anchors[anchor_changes],
        np.array(digests, np.uint64),
        anchor_repeats,
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _run_columns(
    source: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict[str, pa.Array]:
    return {
        "id": source["id"].take(row_indices),
        "variant": source["variant"].take(row_indices),
        "start": pa.array(starts, pa.int32()),
        "windows": pa.array(window_counts, pa.int32()),
    }


def _deduplicate_segments(segments: DataFrame, bucket_windows: int) -> DataFrame:
    """Return the first occurrence of each distinct segment, with its ``copies`` and ``bucket``."""
    distinct_segments = (
        segments.groupBy("anchor", "digest", "windows")
        .agg(
            F.min(F.struct(*_POSITION_KEY)).alias("first"), F.count("*").alias("copies")
        )
        .select("anchor", "digest", "windows", "first.*", "copies")
    )
    num_buckets = F.ceil(F.sum("windows") / bucket_windows)
    return with_group_aggregates(
        distinct_segments, ["anchor"], {"parts": num_buckets}, ["digest"]
    ).select(
        *_POSITION_KEY,
        "windows",
        "copies",
        F.xxhash64("anchor", F.pmod("digest", "parts")).alias("bucket"),
        (F.col("parts") > 1).alias("is_split"),
    )


def _with_segment_text(
    segments: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Join segments to their documents and extract each segment's bytes as ``text``."""
    segments_by_doc = segments.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "windows", "bucket", "is_split")).alias(
            "wanted"
        )
    )

    def with_text(segment: Column) -> Column:
        length = segment.windows + (min_length - 1)
        return segment.withField("text", F.substring("text", segment.start + 1, length))

    is_first_row = (
        F.row_number().over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("id")) == 1
    )
    return (
        texts.join(segments_by_doc, _DOCUMENT_KEY)
        .withColumn("once", is_first_row)
        .where("once")
        .select(*_DOCUMENT_KEY, F.inline(F.transform("wanted", with_text)))
    )


def _find_matched_runs(
    segments: DataFrame, min_length: int, keep_first: bool
) -> DataFrame:
    """Return the runs of windows that have a match among the distinct segments."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _group_buckets_into_blocks(batches):
            yield _BlockSuffixArray(block, min_length).leading_windows()

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _group_buckets_into_blocks(batches):
            yield _BlockSuffixArray(block, min_length).matched_runs(keep_first)

    def partition_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition("bucket").sortWithinPartitions("bucket")

    first_occurrences = partition_by_bucket(segments.where("is_split")).mapInArrow(
        find_first_occurrences, _SEGMENT_TEXT_SCHEMA
    )
    return partition_by_bucket(
        segments.drop("is_split").unionByName(first_occurrences)
    ).mapInArrow(find_matches, _RUNS_SCHEMA)


def _group_buckets_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group whole buckets into blocks large enough to sort efficiently."""
    for batch in rebatch_by_key(batches, "bucket"):
        bucket_starts = _run_starts(batch["bucket"].to_numpy())
        cumulative_windows = np.cumsum(batch["windows"].to_numpy())[bucket_starts]
        block_starts = bucket_starts[
            _run_starts(cumulative_windows // _WINDOWS_PER_BLOCK)
        ].tolist()
        for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


class _BlockSuffixArray:
    """Suffix array over the windows in a block of whole buckets."""

    def __init__(self, block: pa.RecordBatch, min_length: int):
        # Sort into corpus order so that a suffix's index can be used as its position.
        self._block = block.sort_by([(name, "ascending") for name in _POSITION_KEY])
        self._min_length = min_length
        self._data, offsets = flatten_to_bytes(self._block["text"])
        window_counts = self._block["windows"].to_numpy()
        self._rows = np.repeat(np.arange(len(block)), window_counts)
        self._in_block = concat_ranges(offsets[:-1], window_counts)
        self._in_document = concat_ranges(
            self._block["start"].to_numpy(), window_counts
        )
        buckets = np.unique(self._block["bucket"].to_numpy(), return_inverse=True)[1][
            self._rows
        ]
        self._order, self._common = sort_suffixes(
            self._data, self._in_block, buckets, min_length
        )

    def matched_runs(self, keep_first: bool) -> pa.RecordBatch:
        """Return runs of windows with an earlier match, or any match if ``keep_first`` is false."""
        has_match = self._has_match(self._order)
        if not keep_first:
            has_match |= self._has_match(-self._order)
        starts, ends = find_runs(has_match, _run_starts(self._rows))
        return pa.record_batch(
            _run_columns(
                self._block,
                self._rows[starts],
                self._in_document[starts],
                ends - starts,
            )
        )

    def leading_windows(self) -> pa.RecordBatch:
        """Return each window with no earlier match as a segment bucketed by its full hash."""
        first_indices = np.flatnonzero(~self._has_match(self._order))
        starts = self._in_block[first_indices]
        texts = np.lib.stride_tricks.sliding_window_view(self._data, self._min_length)[
            starts
        ]
        columns = _run_columns(
            self._block,
            self._rows[first_indices],
            self._in_document[first_indices],
            np.ones_like(first_indices),
        )
        return pa.record_batch(
            {
                **columns,
                "bucket": window_hashes(self._data, self._min_length)[starts].view(
                    np.int64
                ),
                "text": to_binary_array(
                    texts, self._min_length * np.arange(len(first_indices) + 1)
                ),
            }
        )

    def _has_match(self, positions: np.ndarray) -> np.ndarray:
        has_match = np.zeros(len(positions), bool)
        has_match[self._order] = (
            longest_previous_factors(positions, self._common, self._min_length) > 0
        )
        return has_match


def _merge_covered_spans(window_runs: DataFrame, min_length: int) -> DataFrame:
    """Merge the byte ranges covered by each document's window runs into maximal ``spans``.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def is_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get("starts", index) > F.get("ends", index - 1), F.lit(True)
        )

    end = F.col("start") + F.col("windows") + (min_length - 1)
    span_starts = F.filter("starts", lambda _, index: is_gap_before(index))
    span_ends = F.filter("ends", lambda _, index: is_gap_before(index + 1))
    spans = F.zip_with(
        span_starts, span_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return (
        window_runs.groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", end.alias("end"))).alias("covered"))
        .withColumns(
            {
                "starts": F.sort_array("covered.start"),
                "ends": F.sort_array("covered.end"),
            }
        )
        .select(*_DOCUMENT_KEY, spans.alias("spans"))
    )


def _align_spans_to_characters(text: Column, spans: Column) -> Column:
    """Shrink spans to UTF-8 character boundaries, dropping any that become empty."""

    def find_boundary(offset: Column, step: int) -> Column:
        def is_character_start(index: Column) -> Column:
            return ~F.substring(text, index + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        nearest = F.get(
            F.filter(F.sequence(offset, offset + 3 * step), is_character_start), 0
        )
        return F.coalesce(nearest, offset)

    def align_span(span: Column) -> Column:
        return F.struct(
            find_boundary(span.start, 1).alias("start"),
            find_boundary(span.end, -1).alias("end"),
        )

    return F.filter(F.transform(spans, align_span), lambda span: span.start < span.end)


def _bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``text`` that are not covered by any span."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    # Casting between binary and string preserves the bytes, even for partial UTF-8 characters.
    return F.concat_ws("", gaps.cast("array<string>")).cast("binary")

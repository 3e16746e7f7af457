"""Parquet tables with exactly-once batch commits.

Each batch writes its rows to a new folder and then creates a commit marker. Readers only scan
committed folders, so they never see a partial batch, and a committed batch is not written again.
Concurrent writers to one table are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.sources import files
from tillmark.streaming.spans import Span, compute_covering_spans, in_any_span

_COMMIT_MARKER_DIR = "_committed"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table stored under ``path`` with the given DDL ``schema``.

    With a ``key``, a batch's rows are upserted; without one they are appended. Files are sorted
    by ``sort_by``, which must be part of any key, so that range filters on it can skip data.
    Columns in ``sort_first`` precede it in the sort order, to cluster row types that are read
    separately. The table is compacted every ``compact_after`` batches.
    """

    spark: SparkSession
    path: str
    schema: str
    sort_by: str
    key: Sequence[str] = ()
    compact_after: int = 200
    sort_first: Sequence[str] = ()

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._folders_of(batch_id))

    def commit(self, df: DataFrame, batch_id: str | int) -> None:
        """Write a batch's rows, unless that batch is already committed."""
        if self.has(batch_id):
            return
        self._write(df, self._label(batch_id))
        if len(self._live_folders()) > self.compact_after:
            self.compact()

    def commit_unseen(
        self, df: DataFrame, batch_id: str | int, spans: Sequence[Span]
    ) -> None:
        """Append the distinct rows not yet in the table. All rows must fall within ``spans``."""
        existing_df = self.read(spans)
        new_df = (
            df.select(*existing_df.columns, F.lit(True).alias("_is_new"))
            .union(existing_df.withColumn("_is_new", F.lit(False)))
            .groupBy(existing_df.columns)
            .agg(F.bool_and("_is_new").alias("_is_new"))
            .where("_is_new")
        )
        self.commit(new_df, batch_id)

    def spans_to_read(self, df: DataFrame, low_bits: int = 0) -> list[Span]:
        """Return spans covering ``sort_by`` in ``df``; with no commits, return [] without a scan."""
        return (
            compute_covering_spans(df, self.sort_by, low_bits)
            if self._folders()
            else []
        )

    def read(
        self, spans: Sequence[Span] | None = None, before: str | int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``spans`` or as it was ``before`` a batch."""
        folders = self._live_folders(before)
        df = self._scan(folders)
        if spans is not None:
            df = df.where(in_any_span(self.sort_by, spans))
        return self._newest(df, folders)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read rows whose ``sort_by`` value is in ``df``, filtering before resolving versions."""
        folders = self._live_folders()
        spans = compute_covering_spans(df, self.sort_by) if folders else []
        in_range_df = self._scan(folders).where(in_any_span(self.sort_by, spans))
        matched_df = in_range_df.join(
            df.select(self.sort_by).distinct(), self.sort_by, "left_semi"
        )
        return self._newest(matched_df.select(in_range_df.columns), folders)

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Read the rows written by one committed batch."""
        return self._scan(self._folders_of(batch_id)).drop("_version")

    def compact(self) -> None:
        """Rewrite the current rows as one snapshot, which readers then scan without a shuffle."""
        if len(self._live_folders()) > 1:
            self._write(self.read(), _SNAPSHOT)

    def superseded(self) -> list[str]:
        """Return the paths of the folders that compaction has replaced.

        The table never deletes data. A retention policy may remove these once all batches and
        readers that started before the compaction have finished.
        """
        superseded_folders = set(self._folders()) - set(self._live_folders())
        entries = files.list_entries(self.spark, self.path)
        return [
            files.join_path(self.path, folder)
            for folder in entries
            if folder in superseded_folders
        ]

    @staticmethod
    def _label(batch_id: str | int) -> str:
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"a batch id takes letters, digits, '_', '.' and '-', not {batch_id!r}"
            )
        return f"batch-{batch_id}"

    def _folders(self) -> list[str]:
        """List committed folders, oldest first. Each is named ``<version>-<label>``."""
        return files.list_entries(
            self.spark, files.join_path(self.path, _COMMIT_MARKER_DIR)
        )

    def _folders_of(self, batch_id: str | int) -> list[str]:
        label = self._label(batch_id)
        return [
            folder for folder in self._folders() if folder.partition("-")[2] == label
        ]

    def _live_folders(self, before: str | int | None = None) -> list[str]:
        folders = self._folders()
        if before is not None and (batch_folders := self._folders_of(before)):
            folders = folders[: folders.index(batch_folders[0])]
        snapshots = [
            folder for folder in folders if folder.partition("-")[2] == _SNAPSHOT
        ]
        return folders[folders.index(snapshots[-1]) :] if snapshots else folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _version int")
        return reader.parquet(
            *(files.join_path(self.path, folder) for folder in folders)
        )

    def _newest(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        if self.key and len(folders) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*self.key))
            df = df.withColumn("_newest", latest_version).where("_version = _newest")
        return df.drop("_version", "_newest")

    def _write(self, df: DataFrame, label: str) -> None:
        version = len(self._folders())
        folder = f"{version:09d}-{label}"
        fields = StructType.fromDDL(self.schema)
        columns = [F.col(field.name).cast(field.dataType) for field in fields]
        (
            df.select(*columns, F.lit(version).alias("_version"))
            .sortWithinPartitions(*self.sort_first, self.sort_by)
            .write.mode("overwrite")
            .parquet(files.join_path(self.path, folder))
        )
        files.touch(self.spark, files.join_path(self.path, _COMMIT_MARKER_DIR, folder))

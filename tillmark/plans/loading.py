"""Load CSV exports into the stored raw tables that the warehouse is built from."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.profiling import profile_tables
from tillmark.plans.concurrency import run_concurrently
from tillmark.sources import files
from tillmark.sources.csv import read_seed_csv
from tillmark.sources.raw import OPTIONAL_TABLES, RAW_SCHEMAS, replacing_tables
from tillmark.sources.scratch import checkpoint, checkpoint_folder
from tillmark.sources.store import publish_mart


def _find_exports(
    spark: SparkSession, source: str, elsewhere: Mapping[str, str]
) -> dict[str, str]:
    if unknown := set(elsewhere) - set(RAW_SCHEMAS):
        raise ValueError(f"no such raw tables: {', '.join(sorted(unknown))}")
    csv_paths = {name: files.table_path(source, name, "csv") for name in RAW_SCHEMAS}
    for name in OPTIONAL_TABLES:
        if not files.exists(spark, csv_paths[name]):
            del csv_paths[name]
    csv_paths.update(elsewhere)
    files.require_paths(spark, csv_paths.values())
    return csv_paths


def load_source_csvs(
    spark: SparkSession,
    source: str,
    output: str,
    elsewhere: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each ``<table>.csv`` in ``source`` into a table in ``output``, and profile the tables.

    ``elsewhere`` maps table names to CSV paths that override the defaults. Every export is parsed
    and checkpointed before the previous load is replaced, so a missing file, a header mismatch or
    a value of the wrong type leaves that load intact. If the job is interrupted while replacing
    the tables, reads fail until a load completes.

    A table that does not yet exist in ``output`` is moved from its checkpoint if scratch space is
    on the same file system. All other tables are rewritten.
    """
    csv_paths = _find_exports(spark, source, elsewhere or {})

    def parse_csv(name: str) -> DataFrame:
        return checkpoint(read_seed_csv(spark, csv_paths[name], RAW_SCHEMAS[name]))

    def write_table(name: str) -> DataFrame:
        return publish_mart(
            parsed[name], output, name, "parquet", checkpoint_folder(parsed[name])
        )

    parsed = run_concurrently(spark, parse_csv, list(csv_paths))
    with replacing_tables(spark, output):
        loaded_tables = run_concurrently(spark, write_table, [*parsed])
    return profile_tables(loaded_tables)

"""Run the pipeline from raw tables to tested marts and published tables in resumable stages.

After writing its outputs, a stage adds a marker file with the run ID to each one. The marker is
inside the output directory, so the next write to that directory deletes it first. A stage is
skipped only if all its outputs are complete and have a marker for the current run ID.
"""

import datetime
import hashlib
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.plans import quality
from tillmark.plans.concurrency import run_concurrently
from tillmark.plans.publishing import PUBLICATIONS, publish
from tillmark.plans.star_schema import build_star_schema
from tillmark.plans.warehouse import MARTS, StoredWarehouse
from tillmark.sources import files
from tillmark.sources.files import table_path
from tillmark.sources.raw import REQUIRED_TABLES, require_tables
from tillmark.sources.store import is_published, publish_mart
from tillmark.vocabulary import SEASONAL_ITEMS

log = logging.getLogger(__name__)

STAR_SCHEMA = "star_schema"
QUALITY_REPORT = "quality_report"

# Every stage after the first reads only the star schema and writes a table named after the stage.
STAGES = (
    STAR_SCHEMA,
    QUALITY_REPORT,
    "mart_campaign_lift",
    "mart_cohort_retention",
    "mart_ltv",
    "mart_rfm",
    "significance_testing_results",
)


def _outputs(stage: str) -> Sequence[str]:
    return MARTS if stage == STAR_SCHEMA else [stage]


def _format(name: str) -> str:
    return PUBLICATIONS[name].format if name in PUBLICATIONS else "parquet"


def _run_id(spark: SparkSession, source: str, *settings: object) -> str:
    """Hash the settings and every input file's path, size and modification time."""
    input_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([table_path(source, name) for name in REQUIRED_TABLES])
    )
    (input_hash,) = input_files.select(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr((input_hash, settings)).encode()).hexdigest()[:16]


def _row_count(spark: SparkSession, output: str, name: str) -> DataFrame:
    file_format = _format(name)
    df = (
        spark.read.format(file_format)
        .option("header", True)
        .load(table_path(output, name, file_format))
    )
    return df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: datetime.date | None = None,
    seasonal_names: Sequence[str] = SEASONAL_ITEMS,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Refresh ``output`` from ``source`` and return the stages that ran.

    Restarting after an interruption reruns only incomplete stages; changed inputs or settings
    trigger a full refresh. Failed data tests are recorded in the quality report and do not fail
    the pipeline.
    """
    downstream_stages = STAGES[1 : STAGES.index(stop_after) + 1]
    require_tables(spark, source, REQUIRED_TABLES)
    marker_name = f"_run_{_run_id(spark, source, run_date, sorted(seasonal_names))}"

    def get_marker_path(name: str) -> str:
        return files.join_path(table_path(output, name, _format(name)), marker_name)

    def is_up_to_date(name: str) -> bool:
        is_complete = is_published(spark, output, name, _format(name))
        return is_complete and files.exists(spark, get_marker_path(name))

    def run(stage: str) -> bool:
        if all(map(is_up_to_date, _outputs(stage))):
            log.info("%s is up to date", stage)
            return False
        if stage == STAR_SCHEMA:
            build_star_schema(spark, source, output, seasonal_names=seasonal_names)
        elif stage == QUALITY_REPORT:
            tests = quality.standard_tests(StoredWarehouse(spark, output), run_date)
            publish_mart(quality.quality_report(tests), output, stage)
        else:
            publish(spark, output, output, stage)
        for name in _outputs(stage):
            files.touch(spark, get_marker_path(name))
        log.info("%s is finished", stage)
        return True

    has_run = {
        STAR_SCHEMA: run(STAR_SCHEMA),
        **run_concurrently(spark, run, downstream_stages),
    }
    return [stage for stage, ran in has_run.items() if ran]


def output_row_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read back the 16 outputs of a completed refresh and return their row counts."""
    names = [name for stage in STAGES for name in _outputs(stage)]
    counts = run_concurrently(
        spark, lambda name: _row_count(spark, output, name), names
    )
    return reduce(DataFrame.unionByName, counts.values())

"""Shared fixtures for the Spark session and raw table directories."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillmark.plans.star_schema import build_star_schema


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def rows_read(spark) -> Callable[..., int]:
    """Return a function that runs a job and counts the records its tasks read from files."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_input_records(job: Callable, *args) -> int:
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            job(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = {
            stage
            for info in jobs
            for stage in info.stageIds
            if tracker.getStageInfo(stage)
        }
        store = sc._jsc.sc().statusStore()
        return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)

    return count_input_records


def _sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write low-cardinality tables that combine nulls, duplicates, ties and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "awkward", "empty"])
def source(request) -> str:
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def built(spark, small, tmp_path_factory) -> str:
    """Build the star schema from the small dataset and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("built"))
    build_star_schema(spark, small, output_dir)
    return output_dir

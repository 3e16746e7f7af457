"""Test warehouse builds, data quality checks and refreshes through the Python API and the CLI."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillmark import cli
from tillmark.plans import publishing, quality, refresh
from tillmark.plans.corruption import CORRUPTED_TABLES
from tillmark.plans.star_schema import build_star_schema
from tillmark.plans.warehouse import MARTS, MODELS, Warehouse
from tillmark.queries.definitions import get_query_sql
from tillmark.sources.csv import write_csv
from tillmark.sources.raw import REQUIRED_TABLES, read_raw
from tillmark.sources.store import read_mart
from tillmark.streaming.customer_totals import read_customer_totals
from tillmark.streaming.deliveries import read_order_fact


@pytest.mark.parametrize("mart", MARTS)
def test_materialized_mart_matches_model_sql(spark, small, built, mart):
    assert_matches_sql(read_mart(spark, built, mart), get_query_sql(mart), small)


def test_build_overwrites_marts_and_registers_all_models_for_sql(
    spark, small, awkward, tmp_path
):
    build_star_schema(spark, small, str(tmp_path))
    summary = build_star_schema(
        spark, awkward, str(tmp_path), ["stg_payments"], ["Plain Tea"]
    )
    assert_matches_sql(summary, get_query_sql("mart_summary"), awkward)
    assert {path.stem for path in tmp_path.iterdir()} == {*MARTS, "stg_payments"}
    assert all(spark.catalog.tableExists(name) for name in MODELS)
    for name in ("stg_payments", "stg_customer_segments", "clean_orders"):
        assert_matches_sql(
            spark.sql(f"SELECT * FROM {name}"), get_query_sql(name), awkward
        )
    assert_rows_equal(
        spark.sql("SELECT menu_item_id FROM dim_menu_items WHERE is_seasonal"),
        [[3], [4]],
    )


def test_publish_requires_built_warehouse(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError, match="fct_orders"):
        publishing.publish(spark, small, str(tmp_path), "mart_ltv")


def test_every_quality_check_fails_on_invalid_data(spark, awkward):
    warehouse = Warehouse(spark, awkward)
    models = {model: warehouse[model] for model in quality.PRIMARY_KEYS}
    for model, primary_key in quality.PRIMARY_KEYS.items():
        df = models[model]
        warehouse[model] = df.union(df).union(df.withColumn(primary_key, F.lit(None)))
    warehouse["fct_orders"] = warehouse.fct_orders.withColumn(
        "total_amount", -F.col("total_amount")
    )
    report = quality.quality_report(
        quality.standard_tests(warehouse, date(2024, 1, 1))
    ).collect()
    assert [row.passed for row in report] == [False] * 16
    violations = {(row.model, row.check_name): row.violations for row in report}
    assert violations["fct_orders", "deduped"] == violations["fct_orders", "unique"] + 1


def test_refresh_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    source = made_up.write_tables(
        tmp_path / "raw", made_up.make_edge_case_tables(seed=2)
    )
    output = str(tmp_path / "warehouse")

    def run_refresh(**options) -> list[str]:
        return refresh.refresh_warehouse(
            spark, source, output, date(2024, 6, 28), **options
        )

    def fail_on_ltv(spark, warehouse, output, name):
        if name != "mart_ltv":
            return publishing.publish(spark, warehouse, output, name)
        spark.range(1).write.parquet(f"{output}/mart_ltv.parquet")
        raise OSError("planned failure")

    assert run_refresh(stop_after="star_schema") == ["star_schema"]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(refresh, "publish", fail_on_ltv)
        run_refresh()
    assert run_refresh() == ["mart_ltv"]
    assert run_refresh() == []
    assert_matches_sql(
        read_mart(spark, output, "mart_ltv"), get_query_sql("customer_ltv"), source
    )

    made_up.write_tables(Path(source), made_up.make_edge_case_tables(seed=3))
    assert run_refresh() == list(refresh.STAGES)
    assert_matches_sql(
        read_mart(spark, output, "mart_rfm"), get_query_sql("rfm_segments"), source
    )
    report = read_mart(spark, output, "quality_report")
    assert_matches_sql(report, get_query_sql("quality_report"), source)


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_test_reports_all_checks_and_exits_nonzero_on_failure(
    command, built, capsys
):
    assert command("test", built, "--run-date", "2024-06-28") == 1
    statuses = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert len(statuses) == 16
    assert set(statuses) == {"pass", "FAIL"}


def test_cli_test_succeeds_without_violations(command, empty, tmp_path):
    assert command("build", empty, tmp_path) == 0
    assert command("test", tmp_path, "--strict") == 0


def test_cli_publishing_commands_write_tables(command, built, tmp_path):
    for name in ("publish", "significance", "assumptions", "export-customers"):
        assert command(name, built, tmp_path) == 0
    assert (
        command("query", "kpi_summary", built, "--save", tmp_path, "--format", "json")
        == 0
    )
    assert command("sql", built, "SELECT * FROM dim_locations", "--save", tmp_path) == 0
    extra_tables = {
        "assumption_report",
        "levene_test",
        "customers",
        "kpi_summary",
        "result",
    }
    assert {path.stem for path in tmp_path.iterdir()} == {
        *publishing.PUBLICATIONS,
        *extra_tables,
    }


def test_cli_catalog_commands_create_catalog_tables(spark, command, built, tmp_path):
    options = ["--format", "orc", "--option", "compression", "zlib"]
    assert (
        command("publish-catalog", built, "commanded", "--tables", "mart_ltv", *options)
        == 0
    )
    published = spark.table("commanded.mart_ltv")
    assert all(path.endswith(".zlib.orc") for path in published.inputFiles())
    (tmp_path / "texts.json").write_text('{"dim_locations": {"table": "Stores."}}')
    assert (
        command(
            "document", built, "commanded", "--descriptions", tmp_path / "texts.json"
        )
        == 0
    )
    assert spark.catalog.getTable("commanded.dim_locations").description == "Stores."


def test_cli_backtest_reports_accuracy(command, built, tmp_path, capsys):
    assert command("backtest", "churn", built, tmp_path) == 0
    assert "area_under_roc" in capsys.readouterr().out
    assert {path.stem for path in tmp_path.iterdir()} == {
        "churn_predictions",
        "churn_accuracy",
    }


def test_cli_loads_builds_and_queries_corrupted_data(
    spark, command, small, tmp_path, capsys
):
    exports, dirty, raw, marts = (
        tmp_path / name for name in ("exports", "dirty", "raw", "marts")
    )
    for name in set(REQUIRED_TABLES) - set(CORRUPTED_TABLES):
        write_csv(read_raw(spark, small, name), str(exports), name)
    file_args = [
        arg
        for name in CORRUPTED_TABLES
        for arg in ("--file", name, dirty / f"{name}.csv")
    ]
    assert command("corrupt", small, dirty, "--seed", 7) == 0
    assert command("load", exports, raw, *file_args) == 0
    assert command("build", raw, marts) == 0
    capsys.readouterr()
    assert (
        command("sql", marts, "SELECT count_if(quantity < 0) AS n FROM fct_order_items")
        == 0
    )
    baseline_count = (
        Warehouse(spark, small).fct_order_items.where("quantity < 0").count()
    )
    assert re.findall(r"\d+", capsys.readouterr().out) == [str(baseline_count + 5)]


def test_cli_incremental_commands_populate_tables(spark, command, awkward, tmp_path):
    orders = made_up.make_edge_case_tables(seed=1)["raw_orders"]
    made_up.write_table(
        tmp_path / "landing" / "raw_orders" / "a.parquet", "raw_orders", orders
    )
    output = str(tmp_path / "output")
    assert command("stream", "customer-totals", tmp_path / "landing", output) == 0
    assert command("merge", awkward, output, "monday") == 0
    assert_matches_sql(
        read_customer_totals(spark, output), get_query_sql("buyer_totals"), awkward
    )
    assert_matches_sql(
        read_order_fact(spark, output), get_query_sql("fct_orders"), awkward
    )

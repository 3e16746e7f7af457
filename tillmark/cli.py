"""Load, build, test, publish and query a retail warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmark import queries
from tillmark.operators.faults import SEED
from tillmark.plans import (
    cataloguing,
    corruption,
    loading,
    predictions,
    publishing,
    quality,
    star_schema,
)
from tillmark.plans.refresh import STAGES, refresh_warehouse
from tillmark.plans.warehouse import MARTS, MODELS, StoredWarehouse, open_warehouse
from tillmark.session import build_session
from tillmark.sources import files
from tillmark.sources.catalog import Description, Namespace
from tillmark.sources.raw import read_raw, read_raw_stream
from tillmark.sources.store import materialize, publish_mart, read_mart
from tillmark.streaming import (
    alerts,
    attribution,
    customer_totals,
    deliveries,
    promo_sales,
    staged_orders,
)
from tillmark.vocabulary import SEASONAL_ITEMS

# Maps each stream name to its job function, followed by its raw source tables.
STREAMS = {
    "stage-orders": (staged_orders.stream_stage_orders, "raw_orders"),
    "customer-totals": (customer_totals.stream_customer_totals, "raw_orders"),
    "promo-sales": (promo_sales.stream_daily_promo_sales, "raw_orders"),
    "double-submits": (alerts.stream_double_submit_alerts, "raw_orders"),
    "exposure-spend": (
        attribution.stream_exposure_spend,
        "raw_orders",
        "raw_exposures",
    ),
}

BACKTESTS = {
    "churn": predictions.backtest_churn,
    "customer-value": predictions.backtest_customer_value,
    "loyalty": predictions.backtest_loyalty,
}

_PREVIEW_ROWS = 100


def _show(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(_PREVIEW_ROWS, truncate=False)


def _show_or_save(
    df: DataFrame, name: str, output_dir: str | None, format: str
) -> None:
    if output_dir:
        publish_mart(df, output_dir, name, format)
    else:
        _show(df)


def load(spark: SparkSession, source: str, output: str, file: list[list[str]]) -> None:
    """Load CSV exports into raw tables, and profile them."""
    _show(loading.load_source_csvs(spark, source, output, dict(file)))


def build(
    spark: SparkSession,
    source: str,
    output: str,
    as_tables: list[str],
    seasonal_items: list[str],
) -> None:
    """Build the star schema from raw tables."""
    _show(
        star_schema.build_star_schema(spark, source, output, as_tables, seasonal_items)
    )


def run_tests(
    spark: SparkSession, warehouse: str, run_date: date | None, strict: bool
) -> int:
    """Run the data tests on stored marts; the exit status is 1 if any fails."""
    marts = StoredWarehouse(spark, warehouse)
    tests = quality.standard_tests(marts, run_date)
    if strict:
        tests += quality.strict_tests(marts)
    results = quality.quality_report(tests).collect()
    for model, column, check, violations, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'}  {model}.{column} {check}: {violations} violations"
        )
    return 0 if all(result.passed for result in results) else 1


def publish(
    spark: SparkSession, warehouse: str, output: str, tables: list[str]
) -> None:
    """Publish dashboard tables from stored marts."""
    for table in tables:
        print(
            f"{table}: {publishing.publish(spark, warehouse, output, table).count()} rows"
        )


def publish_catalog(
    spark: SparkSession,
    warehouse: str,
    namespace: str,
    tables: list[str],
    format: str,
    option: list[list[str]],
) -> None:
    """Publish dashboard tables to a catalog, and show their control totals."""
    target = Namespace(spark, namespace, format, dict(option)).create()
    _show(cataloguing.publish_to_catalog(spark, warehouse, target, list(tables)))


def document(
    spark: SparkSession,
    warehouse: str,
    namespace: str,
    descriptions: Path | None,
    format: str,
    option: list[list[str]],
) -> None:
    """Store the marts in a catalog with their descriptions, and show the data dictionary."""
    mart_docs = cataloguing.DESCRIPTIONS
    if descriptions:
        raw_docs = json.loads(descriptions.read_text(encoding="utf-8"))
        mart_docs = {mart: Description(**fields) for mart, fields in raw_docs.items()}
    target = Namespace(spark, namespace, format, dict(option)).create()
    _show(
        cataloguing.document_warehouse(
            open_warehouse(spark, warehouse), target, mart_docs
        )
    )


def significance(spark: SparkSession, warehouse: str, output: str) -> None:
    """Test each promotion against the control, and save the results as CSV."""
    _show(publishing.publish(spark, warehouse, output, "significance_testing_results"))


def assumptions(spark: SparkSession, warehouse: str, output: str) -> None:
    """Check normality and equal variance of the promotion groups, and save both as CSV."""
    _show(*publishing.publish_assumption_checks(spark, warehouse, output))


def export_customers(spark: SparkSession, warehouse: str, output: str) -> None:
    """Export the stored customer dimension as CSV."""
    publishing.export_customers_csv(
        StoredWarehouse(spark, warehouse).dim_customers, output
    )


def refresh(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date | None,
    seasonal_items: list[str],
    stop_after: str,
) -> None:
    """Build, test and publish in a single run, skipping the stages that are up to date."""
    stages = refresh_warehouse(
        spark, source, output, run_date, seasonal_items, stop_after
    )
    print(f"ran {', '.join(stages)}" if stages else "everything is up to date")


def corrupt(spark: SparkSession, source: str, output: str, seed: int) -> None:
    """Write a corrupted copy of the raw tables, with a manifest of the injected faults."""
    _show(corruption.inject_faults_with_manifest(spark, source, output, seed))


def backtest(spark: SparkSession, model: str, warehouse: str, output: str) -> None:
    """Train a model, publish its predictions and report their accuracy."""
    _show(BACKTESTS[model](open_warehouse(spark, warehouse), output).accuracy)


def merge(
    spark: SparkSession, source: str, output: str, delivery_id: str, menu: str | None
) -> None:
    """Merge one delivery of raw orders and order lines into the order fact table."""
    orders, lines = (
        read_raw(spark, source, name) for name in ("raw_orders", "raw_order_items")
    )
    menu_items = read_raw(spark, menu or source, "raw_menu_items")
    is_new = deliveries.merge_order_delivery(
        output, delivery_id, orders, lines, menu_items
    )
    print(f"merged {delivery_id}" if is_new else f"{delivery_id} was merged before")


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Update a table incrementally from incoming files, resuming from the checkpoint."""
    start_stream, *tables = STREAMS[job]
    inputs = [
        read_raw_stream(spark, files.join_path(landing, table), table, files_per_batch)
        for table in tables
    ]
    start_stream(*inputs, output, every).awaitTermination()


def query(
    spark: SparkSession, name: str, source: str, save: str | None, format: str
) -> None:
    """Run a named query, and preview or save its result."""
    _show_or_save(queries.catalogue()[name](spark, source), name, save, format)


def sql(
    spark: SparkSession, warehouse: str, statement: str, save: str | None, format: str
) -> None:
    """Run SQL over the stored marts, and preview its result or save it as ``result``."""
    for mart in MARTS:
        materialize(read_mart(spark, warehouse, mart), mart)
    _show_or_save(spark.sql(statement), "result", save, format)


# Maps each command name to its handler and its space-separated argument names.
COMMANDS: dict[str, tuple[Callable[..., int | None], str]] = {
    "load": (load, "source output --file"),
    "build": (build, "source output --as-tables --seasonal-items"),
    "test": (run_tests, "warehouse --run-date --strict"),
    "publish": (publish, "warehouse output --tables"),
    "publish-catalog": (
        publish_catalog,
        "warehouse namespace --tables --format --option",
    ),
    "document": (document, "warehouse namespace --descriptions --format --option"),
    "significance": (significance, "warehouse output"),
    "assumptions": (assumptions, "warehouse output"),
    "export-customers": (export_customers, "warehouse output"),
    "refresh": (refresh, "source output --run-date --seasonal-items --stop-after"),
    "corrupt": (corrupt, "source output --seed"),
    "backtest": (backtest, "model warehouse output"),
    "merge": (merge, "source output delivery_id --menu"),
    "stream": (stream, "job landing output --every --files-per-batch"),
    "query": (query, "name source --save --format"),
    "sql": (sql, "warehouse statement --save --format"),
}

ARGUMENTS = {
    "source": dict(help="folder to read"),
    "warehouse": dict(help="folder that a build has written"),
    "landing": dict(
        help="folder in whose raw_orders and raw_exposures folders files arrive"
    ),
    "output": dict(help="folder to write to"),
    "namespace": dict(help="catalog namespace to write to, like sales or lake.sales"),
    "delivery_id": dict(
        help="name of the delivery; a name that comes again is ignored"
    ),
    "model": dict(choices=BACKTESTS),
    "job": dict(choices=STREAMS),
    "name": dict(
        choices=queries.catalogue(), metavar="name", help="one of: %(choices)s"
    ),
    "statement": dict(help="Spark SQL that names the marts as tables"),
    "--file": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="an export's own path",
    ),
    "--option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a writer option",
    ),
    "--descriptions": dict(
        type=Path,
        metavar="FILE",
        help='JSON like {"fct_orders": {"table": "...", "columns": {}}}',
    ),
    "--as-tables": dict(
        nargs="+",
        default=[],
        choices=MODELS,
        metavar="MODEL",
        help="staged models to store too",
    ),
    "--seasonal-items": dict(
        nargs="+",
        default=SEASONAL_ITEMS,
        metavar="NAME",
        help="menu items that are seasonal",
    ),
    "--run-date": dict(
        type=date.fromisoformat, help="latest valid order date (default: today)"
    ),
    "--strict": dict(action="store_true", help="run the strict tests as well"),
    "--tables": dict(
        nargs="+", choices=publishing.PUBLICATIONS, default=publishing.PUBLICATIONS
    ),
    "--stop-after": dict(choices=STAGES, default=STAGES[-1]),
    "--seed": dict(type=int, default=SEED),
    "--menu": dict(help="folder that holds the menu (default: the delivery's)"),
    "--every": dict(help="keep running at this interval, like '1 minute'"),
    "--files-per-batch": dict(type=int),
    "--save": dict(metavar="FOLDER", help="store the whole result here"),
    "--format": dict(
        default="parquet", help="parquet, csv, orc, json or a connector's name"
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    handler = args.pop("function")
    return handler(build_session(), **args) or 0

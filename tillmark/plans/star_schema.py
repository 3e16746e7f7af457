"""Build and materialize the star schema."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.plans.concurrency import run_concurrently
from tillmark.plans.warehouse import MARTS, MODELS, Warehouse
from tillmark.sources.raw import REQUIRED_TABLES, require_tables
from tillmark.sources.store import materialize
from tillmark.vocabulary import SEASONAL_ITEMS

# The column summed for each mart's control total.
_AMOUNTS = {
    "fct_orders": "total_amount",
    "fct_order_items": "line_total",
    "dim_customers": "total_spend",
}


def build_star_schema(
    spark: SparkSession,
    source: str,
    output: str,
    as_tables: Collection[str] = (),
    seasonal_names: Sequence[str] = SEASONAL_ITEMS,
) -> DataFrame:
    """Stage and clean the raw tables, overwrite the ten marts in ``output`` and summarise them.

    Every model can then be queried by name in the session's SQL. Staged and cleaned models are
    views, except for those in ``as_tables``, which are materialized alongside the marts.
    """
    if unknown := set(as_tables) - set(MODELS):
        raise ValueError(f"no such models: {', '.join(sorted(unknown))}")
    require_tables(spark, source, REQUIRED_TABLES)
    warehouse = Warehouse(spark, source, seasonal_names)

    def build_model(name: str) -> None:
        materialization = "table" if name in MARTS or name in as_tables else "view"
        warehouse[name] = materialize(warehouse[name], name, materialization, output)
        if name == "fct_orders":
            # Build dim_customers from the materialized fact table to avoid cleaning orders again.
            warehouse["clean_orders"] = warehouse.fct_orders
            build_model("dim_customers")

    for name in MODELS:
        if name not in MARTS:
            build_model(name)
    run_concurrently(
        spark, build_model, [name for name in MARTS if name != "dim_customers"]
    )
    return mart_summary(warehouse)


def mart_summary(warehouse: Warehouse) -> DataFrame:
    """Return each mart's row count and, for marts with a monetary amount, its control total."""

    def summarise_mart(name: str) -> DataFrame:
        control_total = F.sum(_AMOUNTS[name]) if name in _AMOUNTS else F.lit(None)
        return warehouse[name].agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            control_total.cast("decimal(30,2)").alias("amount_sum"),
        )

    return reduce(DataFrame.unionByName, map(summarise_mart, MARTS))

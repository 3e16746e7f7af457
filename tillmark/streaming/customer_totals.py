"""Maintain each customer's lifetime order dates, count and spend from the order stream.

An order is retracted when a duplicate of its id arrives, which a streaming aggregate can't do.
Each micro-batch therefore updates a ledger of order ids that records additions and retractions,
then applies those changes to the affected customers. Customer metrics are stored per day, so
that the first and last order dates can be recomputed after a retraction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.numbers import to_cents, from_cents
from tillmark.operators.staging import stg_orders
from tillmark.sources import files
from tillmark.streaming.running import start
from tillmark.streaming.tables import BatchTable

_ORDER_DETAIL_COLUMNS = ("customer_id", "order_date", "total_amount")


def ledger_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the ledger of order ids. ``change`` is 1 for an addition and -1 for a retraction."""
    schema = (
        "order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2),"
        " change int"
    )
    path = files.join_path(output, "order_ledger")
    return BatchTable(spark, path, schema, sort_by="order_id", key=["order_id"])


def totals_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table that backs ``read_customer_totals``."""
    schema = (
        "customer_id bigint, first_order date, last_order date, total_orders bigint,"
        " total_spend decimal(20,2),"
        " days array<struct<order_date date, orders bigint, priced bigint, cents bigint>>"
    )
    path = files.join_path(output, "customer_totals")
    return BatchTable(spark, path, schema, sort_by="customer_id", key=["customer_id"])


def _ledger_entries(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a ledger entry for each order id in a batch: addition, retraction or no change."""
    incoming = orders.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        *(F.max(column).alias(column) for column in _ORDER_DETAIL_COLUMNS)
    )
    existing = F.col("known")
    was_counted = existing["change"] == 1
    change = (
        F.when(was_counted, -1)
        .when(existing.isNull() & (F.col("copies") == 1), 1)
        .otherwise(0)
    )
    detail_columns = [
        F.when(was_counted, existing[column]).otherwise(F.col(column)).alias(column)
        for column in _ORDER_DETAIL_COLUMNS
    ]
    return incoming.join(
        ledger.select(
            "order_id", F.struct(*_ORDER_DETAIL_COLUMNS, "change").alias("known")
        ),
        "order_id",
        "left",
    ).select("order_id", *detail_columns, change.alias("change"))


def _compute_updated_totals(changes: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply ledger changes to the affected customers' stored totals and return the new totals."""
    change = F.col("change")
    amount = F.col("total_amount")
    deltas = changes.select(
        "customer_id",
        "order_date",
        change.alias("orders"),
        F.when(amount.isNotNull(), change).alias("priced"),
        (change * to_cents(amount)).alias("cents"),
    )
    existing_daily_totals = totals.select("customer_id", F.inline("days"))
    has_orders = F.col("orders") > 0
    order_date = F.when(has_orders, F.col("order_date"))
    daily_metrics = F.when(
        has_orders, F.struct("order_date", "orders", "priced", "cents")
    )
    return (
        deltas.unionByName(existing_daily_totals)
        .groupBy("customer_id", "order_date")
        .agg(*(F.sum(metric).alias(metric) for metric in ("orders", "priced", "cents")))
        .groupBy("customer_id")
        .agg(
            F.min(order_date).alias("first_order"),
            F.max(order_date).alias("last_order"),
            F.sum("orders").alias("total_orders"),
            F.when(F.sum("priced") > 0, from_cents(F.sum("cents"))).alias(
                "total_spend"
            ),
            F.collect_list(daily_metrics).alias("days"),
        )
    )


def apply_batch(raw_orders: DataFrame, batch: int, output: str) -> None:
    """Merge one micro-batch into the totals. Idempotent, so it can be retried after any failure."""
    spark = raw_orders.sparkSession
    ledger = ledger_table(spark, output)
    totals = totals_table(spark, output)
    orders = stg_orders(raw_orders).dropna(subset=["order_id"])
    ledger.commit(_ledger_entries(orders, ledger.read_near(orders)), batch)
    changes = (
        ledger.read_batch(batch).where("change != 0").dropna(subset=["customer_id"])
    )
    totals.commit(_compute_updated_totals(changes, totals.read_near(changes)), batch)


def stream_customer_totals(
    raw_orders: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert totals for the customers affected by each micro-batch of orders."""
    writer = raw_orders.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(df, batch_id, output)
    )
    return start(writer, output, every)


def read_customer_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return totals for each customer with at least one order that has not been retracted."""
    return totals_table(spark, output).read().where("total_orders > 0").drop("days")

"""Stage incoming orders, quarantining those without an id or a parseable date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators.staging import ORDER_SCHEMA, stg_orders
from tillmark.sources import files
from tillmark.streaming.running import start

_SCHEMA = (
    f"{ORDER_SCHEMA}, raw_order_date string, reject_reason string, destination string"
)


def stream_stage_orders(
    raw_orders: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming order to the staged table or to the quarantine.

    Both are partitions of one file sink, so a batch is read once and committed to both atomically.
    """
    reject_reason = F.when(F.isnull("order_id"), "no_id").when(
        F.isnull("order_date"), "bad_date"
    )
    routed_orders = stg_orders(raw_orders, raw_order_date="orderdate").withColumns(
        {
            "raw_order_date": F.when(
                reject_reason.isNotNull(), F.col("raw_order_date")
            ),
            "reject_reason": reject_reason,
            "destination": F.when(reject_reason.isNull(), "staged").otherwise(
                "quarantine"
            ),
        }
    )
    writer = routed_orders.writeStream.format("parquet").partitionBy("destination")
    return start(
        writer.option("path", files.join_path(output, "orders")), output, every
    )


def _read_by_destination(
    spark: SparkSession, output: str, destination: str
) -> DataFrame:
    orders = spark.read.schema(_SCHEMA).parquet(files.join_path(output, "orders"))
    return orders.where(F.col("destination") == destination).drop("destination")


def read_staged_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return the orders that passed validation."""
    return _read_by_destination(spark, output, "staged").drop(
        "raw_order_date", "reject_reason"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the rejected orders, with their ``reject_reason`` and unparsed ``raw_order_date``."""
    return _read_by_destination(spark, output, "quarantine")

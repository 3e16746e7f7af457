"""Track daily orders and revenue for each running promotion and for the control group."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.numbers import to_cents, from_cents, money_per_count
from tillmark.functions.text import promo_group
from tillmark.operators.staging import stg_orders
from tillmark.sources import files
from tillmark.streaming.running import start
from tillmark.streaming.tables import BatchTable

_PROMO_DAY_KEYS = ("order_date", "promo_id")
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def sales_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table that backs ``read_daily_promo_sales``."""
    schema = "order_date date, promo_id string, order_count bigint, priced bigint, cents bigint"
    path = files.join_path(output, "daily_promo_sales")
    return BatchTable(spark, path, schema, sort_by="order_date", key=_PROMO_DAY_KEYS)


def _deduplicate_stream(orders: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Needs update mode.

    This is ``dropDuplicates`` written as an aggregate, so that partial aggregation merges duplicates
    before the shuffle. In a stream, ``current_timestamp`` is the batch time and is stable on replay.
    """
    return (
        orders.withColumn("_batch_time", F.current_timestamp())
        .groupBy(orders.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_first"))
        .where("_is_first")
        .drop("_is_first")
    )


def _compute_daily_sales_updates(
    orders: DataFrame, existing_sales: DataFrame
) -> DataFrame:
    """Return updated metrics for each day and promotion group that has new orders."""
    deltas = orders.select(
        "order_date",
        promo_group().alias("promo_id"),
        F.lit(1).alias("order_count"),
        F.isnotnull("total_amount").cast("int").alias("priced"),
        to_cents("total_amount").alias("cents"),
        F.lit(True).alias("is_changed"),
    )
    sum_exprs = [
        F.sum(metric).alias(metric) for metric in ("order_count", "priced", "cents")
    ]
    return (
        deltas.unionByName(existing_sales, allowMissingColumns=True)
        .groupBy(*_PROMO_DAY_KEYS)
        .agg(*sum_exprs, F.bool_or("is_changed").alias("is_changed"))
        .where("is_changed")
    )


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already set."""
    is_configured = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    if not is_configured:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def stream_daily_promo_sales(
    raw_orders: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the days affected by each micro-batch; a late order counts toward its order date.

    Exact duplicates count once; distinct rows that share an id each count. Deduplicating without
    a watermark takes one state entry per order, which is too much state for the JVM heap.
    """

    def upsert_batch(new_orders: DataFrame, batch_id: int) -> None:
        table = sales_table(new_orders.sparkSession, output)
        if table.has(batch_id):
            # Spark only commits a batch's state if the batch is evaluated, even on a replay.
            new_orders.write.format("noop").mode("append").save()
        else:
            table.commit(
                _compute_daily_sales_updates(new_orders, table.read()), batch_id
            )

    orders = stg_orders(raw_orders).dropna(subset=["order_id", "order_date"])
    writer = (
        _deduplicate_stream(orders)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with _default_to_rocksdb_state_store(raw_orders.sparkSession):
        return start(writer, output, every)


def read_daily_promo_sales(spark: SparkSession, output: str) -> DataFrame:
    """Return order count, revenue and average order value for every day and promotion group."""
    daily_sales = sales_table(spark, output).read()
    return daily_sales.select(
        *_PROMO_DAY_KEYS,
        "order_count",
        from_cents("cents").alias("revenue"),
        money_per_count("cents", "priced").alias("aov"),
    )

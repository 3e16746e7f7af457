"""Attribute orders to impressions from the preceding 30 days, as both streams arrive.

A stream-stream join would pair all of a high-volume customer's impressions and orders in a single
task. Instead, each micro-batch stores its new events, aggregates the affected customers' orders
over the surrounding days, and upserts the impressions whose metrics changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.dates import is_midnight
from tillmark.functions.numbers import from_cents
from tillmark.operators.campaigns import ATTRIBUTION_DAYS
from tillmark.operators.joins import salted_join, split_join
from tillmark.operators.staging import ORDER_SCHEMA, stg_offer_exposures, stg_orders
from tillmark.operators.totals import daily_totals, totals_from_day
from tillmark.sources import files
from tillmark.sources.scratch import temporary_checkpoint
from tillmark.streaming.running import start
from tillmark.streaming.spans import widen_spans
from tillmark.streaming.tables import BatchTable

_METRIC_COLUMNS = ("orders", "cents", "new_orders")
# Impressions that share this key match the same orders.
_PERIOD_START_KEY = ("customer_id", "day", "at_midnight")


def events_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of distinct orders and impressions; the other type's columns are null."""
    schema = (
        f"{ORDER_SCHEMA}, exposure_id bigint, campaign_id bigint, exposure_date timestamp_ntz,"
        " day_number int"
    )
    # Each file holds impressions, then orders, both sorted by day, so a scan can skip either type.
    path = files.join_path(output, "events")
    return BatchTable(
        spark, path, schema, sort_by="day_number", sort_first=["order_date"]
    )


def spend_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table that backs ``read_exposure_spend``."""
    schema = (
        "exposure_id bigint, customer_id bigint, campaign_id bigint, orders_after_ad bigint,"
        " spend_after_ad decimal(20,2)"
    )
    path = files.join_path(output, "exposure_spend")
    return BatchTable(spark, path, schema, sort_by="exposure_id", key=["exposure_id"])


def _exposures(events: DataFrame) -> DataFrame:
    """Filter to impressions. Parquet pushdown works on the order date, but not on timestamp_ntz."""
    exposure_ts = F.col("exposure_date")
    return events.where(F.isnull("order_date") & exposure_ts.isNotNull()).withColumns(
        {"day": exposure_ts.cast("date"), "at_midnight": is_midnight(exposure_ts)}
    )


def _sums_by_period_start(events: DataFrame) -> DataFrame:
    """Aggregate order metrics by attribution period start, dropping periods with no orders."""
    orders = events.where(F.col("order_date").isNotNull())
    daily = daily_totals(orders, F.count_if("is_new").alias("new_orders"))
    period_starts = _exposures(events).select(*_PERIOD_START_KEY).distinct()
    # Orders are treated as placed at midnight, so only midnight impressions match same-day orders.
    period_totals = totals_from_day(
        period_starts,
        daily,
        _METRIC_COLUMNS,
        ATTRIBUTION_DAYS,
        own_day=F.col("at_midnight"),
    )
    return period_totals.where(F.col("orders") > 0)


def _changed_exposures(events: DataFrame, period_totals: DataFrame) -> DataFrame:
    """Return metrics for matched impressions where the impression or an order ``is_new``."""
    return (
        salted_join(
            _exposures(events), period_totals, _PERIOD_START_KEY, row_id="exposure_id"
        )
        .where((F.col("new_orders") > 0) | F.col("is_new"))
        .withColumns(
            {"orders_after_ad": F.col("orders"), "spend_after_ad": from_cents("cents")}
        )
    )


def apply_batch(arrived: DataFrame, batch: int, output: str) -> None:
    """Merge one micro-batch of staged events into the stored metrics. Idempotent."""
    spark = arrived.sparkSession
    events = events_table(spark, output)
    spend = spend_table(spark, output)
    event_date = F.coalesce("order_date", F.col("exposure_date").cast("date"))
    arrived = arrived.withColumn("day_number", F.unix_date(event_date)).dropna(
        subset=["customer_id", "day_number"]
    )
    day_spans = events.spans_to_read(arrived)
    events.commit_unseen(arrived, batch, day_spans)
    new_events = events.read_batch(batch).withColumn("is_new", F.lit(True))
    events_in_range = events.read(
        widen_spans(day_spans, ATTRIBUTION_DAYS), before=batch
    )
    existing_events = events_in_range.withColumn("is_new", F.lit(False))
    affected_customers = new_events.select("customer_id").distinct()
    customer_history = split_join(
        existing_events, affected_customers, "customer_id", "left_semi"
    )
    # Joining to the totals restricts impressions to the affected customers. Checkpointing gives
    # Spark their size, so a small batch's totals are broadcast and no old impression is shuffled.
    with temporary_checkpoint(
        _sums_by_period_start(new_events.unionByName(customer_history))
    ) as period_totals:
        spend.commit(
            _changed_exposures(new_events.unionByName(existing_events), period_totals),
            batch,
        )


def stream_exposure_spend(
    raw_orders: DataFrame,
    raw_exposures: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update each impression's attributed orders and spend, whichever side arrives first."""
    orders = stg_orders(raw_orders).dropna(subset=["order_id"])
    events = orders.unionByName(
        stg_offer_exposures(raw_exposures), allowMissingColumns=True
    )
    writer = events.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(df, batch_id, output)
    )
    return start(writer, output, every)


def read_exposure_spend(spark: SparkSession, output: str) -> DataFrame:
    """Return the order count and spend for each impression with attributed orders."""
    return spend_table(spark, output).read()

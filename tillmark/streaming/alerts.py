"""Raise an alert when the order stream shows the same purchase twice within seconds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.dates import second_of_day
from tillmark.operators.cleaning import DOUBLE_SUBMIT_SECONDS, PURCHASE_KEY
from tillmark.operators.joins import salt_count
from tillmark.operators.staging import stg_orders
from tillmark.sources import files
from tillmark.sources.scratch import temporary_checkpoint
from tillmark.streaming.running import start
from tillmark.streaming.tables import BatchTable

# Submissions are joined by time slot. A submission's match window overlaps at most two slots.
_SLOT_SECONDS = 4 * DOUBLE_SUBMIT_SECONDS
_SUBMISSIONS_PER_SALT = 32
# Partition the lag/lead window by period so that no task sorts a full day of a hot purchase key.
_PERIOD_SECONDS = 600
# Parquet skips pages of tens of thousands of alerts, so splitting at smaller id gaps saves no I/O.
_LOW_ID_BITS = 16


def submissions_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of distinct submissions: purchase key, order id and second of the day."""
    schema = (
        "order_id bigint, customer_id bigint, store_location_id bigint, promo_id bigint,"
        " order_date date, total_amount decimal(10,2), day_number int, second int"
    )
    return BatchTable(
        spark, files.join_path(output, "submissions"), schema, sort_by="day_number"
    )


def alerts_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table that backs ``read_double_submit_alerts``."""
    schema = "order_id bigint, earlier_order_id bigint"
    return BatchTable(
        spark, files.join_path(output, "alerts"), schema, sort_by="order_id"
    )


def _match_candidates(submissions: DataFrame) -> DataFrame:
    """Keep submissions close in time to another with the same key or to a period boundary."""
    second = F.col("second")
    period_start = F.col("period_start")
    period_window = Window.partitionBy(*PURCHASE_KEY, "period_start").orderBy("second")
    prev_second = F.coalesce(F.lag(second).over(period_window), period_start - 1)
    next_second = F.coalesce(
        F.lead(second).over(period_window), period_start + _PERIOD_SECONDS
    )
    return (
        submissions.withColumn("period_start", second - second % _PERIOD_SECONDS)
        .withColumn("gap", F.least(second - prev_second, next_second - second))
        .where(F.col("gap") <= DOUBLE_SUBMIT_SECONDS)
        .select("order_id", *PURCHASE_KEY, "second", "is_new")
    )


def matching_submissions(
    new_submissions: DataFrame, all_submissions: DataFrame
) -> DataFrame:
    """Match new submissions against all submissions and return each pair's later and earlier id.

    In skewed slots, the new submissions are salted and the other side is replicated per salt, so
    that the join for one purchase key is spread across many tasks.
    """
    second = F.col("second")
    overlapping_slots = F.sequence(
        F.floor((second - DOUBLE_SUBMIT_SECONDS) / _SLOT_SECONDS),
        F.floor((second + DOUBLE_SUBMIT_SECONDS) / _SLOT_SECONDS),
    )

    def key_by_slot(df: DataFrame, slot: Column, alias: str) -> DataFrame:
        # Wrapping the join key in a struct makes the join null-safe.
        return df.withColumn("slot", slot).select(
            F.struct(*PURCHASE_KEY, "slot").alias("slot"),
            F.struct("second", "order_id").alias(alias),
        )

    left_df = key_by_slot(new_submissions, F.explode(overlapping_slots), "this")
    right_df = key_by_slot(all_submissions, F.floor(second / _SLOT_SECONDS), "other")
    required_salts = F.least(
        F.ceil(F.count("*") / _SUBMISSIONS_PER_SALT), F.lit(salt_count(all_submissions))
    )
    skewed_slots = (
        right_df.groupBy("slot")
        .agg(required_salts.alias("salts"))
        .where(F.col("salts") > 1)
    )
    num_salts = F.coalesce("salts", F.lit(1))
    num_partitions = int(
        all_submissions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            df.join(skewed_slots, "slot", "left").withColumn("salt", salt).drop("salts")
        )
        # A few submissions can produce many pairs, so AQE must not coalesce these partitions.
        return df.repartition(num_partitions, "slot", "salt")

    left, right = F.col("this"), F.col("other")
    return (
        salt_and_repartition(left_df, F.pmod(F.xxhash64(left), num_salts))
        .join(
            salt_and_repartition(
                right_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
            ["slot", "salt"],
        )
        .where(left["order_id"] != right["order_id"])
        .where(F.abs(left["second"] - right["second"]) <= DOUBLE_SUBMIT_SECONDS)
        .select(
            F.greatest(left, right)["order_id"].alias("order_id"),
            F.least(left, right)["order_id"].alias("earlier_order_id"),
        )
    )


def apply_batch(raw_orders: DataFrame, batch: int, output: str) -> None:
    """Write one micro-batch's new alerts. Idempotent, so it can be retried after any failure."""
    spark = raw_orders.sparkSession
    submissions = submissions_table(spark, output)
    alerts = alerts_table(spark, output)
    incoming = (
        stg_orders(raw_orders)
        .dropna(subset=["order_id", "order_date", "order_time"])
        .withColumn("day_number", F.unix_date("order_date"))
        .withColumn("second", second_of_day("order_time"))
    )
    day_spans = submissions.spans_to_read(incoming)
    submissions.commit_unseen(incoming, batch, day_spans)
    new_df = submissions.read_batch(batch).withColumn("is_new", F.lit(True))
    existing_df = submissions.read(day_spans, before=batch).withColumn(
        "is_new", F.lit(False)
    )
    with temporary_checkpoint(
        _match_candidates(new_df.unionByName(existing_df))
    ) as candidates:
        matches = matching_submissions(candidates.where("is_new"), candidates)
        alerts.commit_unseen(
            matches, batch, alerts.spans_to_read(candidates, _LOW_ID_BITS)
        )


def stream_double_submit_alerts(
    raw_orders: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each matching pair of order ids once, as soon as both submissions have arrived."""
    writer = raw_orders.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(df, batch_id, output)
    )
    return start(writer, output, every)


def read_double_submit_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return all alerts, each an ``order_id`` and the ``earlier_order_id`` it duplicates."""
    return alerts_table(spark, output).read()

"""Customer clustering and backtested predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.learning import clusters
from tillmark.operators.rfm import segment_buyers
from tillmark.plans import predictions
from tillmark.plans.warehouse import open_warehouse
from tillmark.sources.scratch import scratch_folder


def rfm_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's RFM cluster assignment and rule-based segment."""
    segments = segment_buyers(open_warehouse(spark, source).clean_orders)
    return clusters.assign_rfm_clusters(
        segments.select("customer_id", "r", "f", "m", "segment")
    )


def predict_churn(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's probability of no orders in 90 days and save evaluation metrics."""
    output = output or scratch_folder(spark, "predictions")
    return predictions.backtest_churn(open_warehouse(spark, source), output).predictions


def predict_customer_value(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's spend over the next 90 days and save evaluation metrics."""
    output = output or scratch_folder(spark, "predictions")
    return predictions.backtest_customer_value(
        open_warehouse(spark, source), output
    ).predictions


def predict_loyalty(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's probability of becoming loyal and save holdout metrics."""
    output = output or scratch_folder(spark, "predictions")
    return predictions.backtest_loyalty(
        open_warehouse(spark, source), output
    ).predictions

"""Churn and customer value prediction, with backtesting.

Predictions are made as of a cutoff one horizon before the latest order, and compared with actual
outcomes. The models are trained as of a training cutoff one horizon before that, so all training
labels come from on or before the prediction cutoff and no later data leaks into training.

If the history is too short for a full horizon before the cutoff, the training cutoff is the median
date of the earlier orders instead, and predictions are extrapolated to the full horizon.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import money_sum, null_to_zero, safe_divide
from tillmark.learning.accuracy import evaluate_classification, evaluate_regression
from tillmark.learning.classifier import fit_predict_probability
from tillmark.sources.scratch import checkpoint

HORIZON_DAYS = 90

# Lookback windows, in days, for the recent order count features.
_LOOKBACK_WINDOWS = (30, 90, 180)
# Smoothing added to each observed period, so a new customer's first days don't dominate their rate.
_WARMUP_DAYS = 30
# Spend rate smoothing, as a fraction of mean tenure so that it has equal weight at both cutoffs.
_WARMUP_FRACTION = 0.15


def _compute_cutoffs(orders: DataFrame, horizon: int) -> tuple[int, int]:
    """Compute the prediction and training cutoffs, in epoch days, from daily order counts."""
    order_days = orders.select(F.unix_date("order_date").alias("day")).dropna()
    daily_counts = sorted(order_days.groupBy("day").count().collect())
    cutoff = daily_counts[-1].day - horizon if daily_counts else 0
    cumsum = list(accumulate(count for day, count in daily_counts if day < cutoff))
    median_day = (
        daily_counts[bisect_left(cumsum, cumsum[-1] / 2)].day if cumsum else cutoff - 1
    )
    return cutoff, max(cutoff - horizon, median_day)


def _build_customer_histories(orders: DataFrame, horizon: int) -> DataFrame:
    """Aggregate each customer's history and outcomes over the next ``days``, at both cutoffs."""
    prediction_cutoff, train_cutoff = _compute_cutoffs(orders, horizon)
    cutoff = F.when(F.col("is_training"), train_cutoff).otherwise(prediction_cutoff)
    days_ahead = F.when(
        F.col("is_training"), prediction_cutoff - train_cutoff
    ).otherwise(horizon)
    age, amount = F.col("age"), F.col("total_amount")
    is_past = age >= 0
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .withColumn("is_training", F.explode(F.lit([True, False])))
        .withColumn("age", cutoff - F.unix_date("order_date"))
        .where(age >= -days_ahead)
        .groupBy("customer_id", "is_training")
        .agg(
            F.min(F.when(is_past, age)).alias("silence"),
            F.max(age).alias("tenure"),
            F.count_if(is_past).alias("orders"),
            *(
                F.count_if(is_past & (age < days)).alias(f"orders_{days}")
                for days in _LOOKBACK_WINDOWS
            ),
            null_to_zero(money_sum(F.when(is_past, amount))).alias("past_spend"),
            null_to_zero(money_sum(F.when(~is_past, amount))).alias("actual_spend"),
            F.bool_and(is_past).alias("churned"),
        )
        .where(F.col("orders") > 0)
        .withColumns(
            {
                "days": days_ahead,
                "periods": days_ahead / (prediction_cutoff - train_cutoff),
            }
        )
    )


def _with_churn_probability(orders: DataFrame, horizon: int) -> DataFrame:
    recency = F.col("silence")
    tenure = F.col("tenure")
    daily_rate = (F.col("orders") + 1) / (tenure - recency + _WARMUP_DAYS)
    count_cols = [
        "silence",
        "tenure",
        "orders",
        *(f"orders_{days}" for days in _LOOKBACK_WINDOWS),
    ]
    features = F.array(
        *map(F.log1p, count_cols),
        F.log(daily_rate),
        # Expected number of orders since the last one, at the customer's historical rate.
        F.log1p(recency * daily_rate),
        (recency + 1) / (tenure + 1),
    )
    histories = checkpoint(_build_customer_histories(orders, horizon))
    features_df = histories.withColumn("features", array_to_vector(features))
    scored = fit_predict_probability(
        features_df, F.col("is_training"), "churned", penalty=1.0
    )
    # Compound the probability: churn over several training periods means no orders in any of them.
    return scored.withColumn("probability", F.pow("probability", "periods"))


def predict_churn(orders: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's probability of no order after the cutoff, and the actual outcome."""
    return (
        _with_churn_probability(orders, horizon)
        .where(~F.col("is_training"))
        .select(
            "customer_id", "churned", F.col("probability").alias("churn_probability")
        )
    )


def churn_accuracy(predictions: DataFrame) -> DataFrame:
    """Evaluate the output of ``predict_churn`` against actual churn."""
    return evaluate_classification(predictions, "churned", "churn_probability")


def predict_customer_value(orders: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the predicted and actual spend after the cutoff for each existing customer.

    The prediction is the product of the retention probability, the customer's historical spend
    rate and a calibration factor that matches the training period's total spend. It is linear in
    past spend, so it applies to shared walk-in accounts as well as to individual customers.
    """
    customers = _with_churn_probability(orders, horizon)
    observed_days = F.col("tenure") + 1
    mean_days = dict(
        customers.groupBy("is_training").agg(F.avg(observed_days)).collect()
    )
    smoothing = _WARMUP_FRACTION * F.when(
        F.col("is_training"), mean_days.get(True, 0.0)
    ).otherwise(mean_days.get(False, 0.0))
    expected = (
        (1 - F.col("probability"))
        * safe_divide("past_spend", observed_days + smoothing)
        * F.col("days")
    )
    (calibration,) = (
        customers.where("is_training")
        .select(
            F.coalesce(safe_divide(F.sum("actual_spend"), F.sum(expected)), F.lit(1.0))
        )
        .first()
    )
    return customers.where(~F.col("is_training")).select(
        "customer_id",
        "past_spend",
        "actual_spend",
        (calibration * expected).alias("predicted_spend"),
    )


def customer_value_accuracy(predictions: DataFrame) -> DataFrame:
    """Evaluate the output of ``predict_customer_value`` against actual spend."""
    return evaluate_regression(predictions, "actual_spend", "predicted_spend")

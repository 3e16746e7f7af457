"""Predict which new customers become loyal, using only their first order."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import hour_of_day
from tillmark.learning.accuracy import evaluate_classification
from tillmark.learning.classifier import fit_predict_probability
from tillmark.operators.cleaning import dedupe_keep_earliest
from tillmark.operators.joins import split_join
from tillmark.sources.scratch import checkpoint
from tillmark.vocabulary import LOYAL

# Customers whose id is a multiple of this form the holdout set: scored, but not trained on.
HOLDOUT_MODULUS = 5

_WAIT_THRESHOLDS = (1, 3, 7, 14, 30, 60, 120)
# Keep every feature; by default the vectorizer would keep only the most frequent ones.
_MAX_FEATURES = 2**31 - 1


def _categorical_feature(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def _get_first_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each segmented customer's earliest dated order, breaking ties by lowest order id."""
    dated_orders = orders.dropna(subset=["order_date"]).select(
        "customer_id",
        "order_date",
        "order_id",
        "order_time",
        "payment_type_lower",
        "promo_id",
    )
    customer_segments = customers.select("customer_id", "segment_id", "join_date")
    return dedupe_keep_earliest(
        dated_orders, key="customer_id", order_by="order_date"
    ).join(customer_segments.dropna(subset=["segment_id"]), "customer_id")


def _with_categorical_features(
    first_orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Add a ``traits`` array of categorical features, such as ``hour=7`` or ``item=12``."""
    item_features = F.collect_set(_categorical_feature("item", F.col("menu_item_id")))
    category_features = F.collect_set(
        _categorical_feature("category", F.col("category"))
    )
    baskets = (
        split_join(lines, first_orders, "order_id", "left_semi")
        .join(menu, "menu_item_id")
        .groupBy("order_id")
        .agg(F.concat(item_features, category_features).alias("contents"))
    )
    hour = hour_of_day("order_time")
    days_since_join = F.datediff("order_date", "join_date")
    context_features = F.array(
        _categorical_feature("hour", hour),
        _categorical_feature("daypart", F.floor(hour / 3)),
        _categorical_feature("weekday", F.dayofweek("order_date")),
        _categorical_feature("payment", F.col("payment_type_lower")),
        _categorical_feature("promotion", F.isnotnull("promo_id")),
        *(
            _categorical_feature(f"waited_{days}", days_since_join >= days)
            for days in _WAIT_THRESHOLDS
        ),
    )
    features = F.concat(context_features, F.coalesce("contents", F.array()))
    return first_orders.join(baskets, "order_id", "left").withColumn("traits", features)


def predict_loyalty(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    segment: int = LOYAL,
) -> DataFrame:
    """Predict the probability that each segmented customer with a dated order is currently loyal.

    Features are the first order's items, hour, payment type and promotion, and the days between
    the customer's join date and that order.
    """
    first_orders = checkpoint(_get_first_orders(customers, orders))
    labelled_df = checkpoint(
        _with_categorical_features(first_orders, lines, menu).select(
            "customer_id",
            (F.col("segment_id") == segment).alias("is_loyal"),
            (F.col("customer_id") % HOLDOUT_MODULUS == 0).alias("is_holdout"),
            "traits",
        )
    )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES
    )
    features_df = vectorizer.fit(labelled_df).transform(labelled_df)
    scored = fit_predict_probability(
        features_df, ~F.col("is_holdout"), "is_loyal", penalty=50.0
    )
    return scored.select(
        "customer_id",
        "is_loyal",
        "is_holdout",
        F.col("probability").alias("loyal_probability"),
    )


def loyalty_accuracy(predictions: DataFrame) -> DataFrame:
    """Evaluate the output of ``predict_loyalty`` on the holdout set."""
    return evaluate_classification(
        predictions.where("is_holdout"), "is_loyal", "loyal_probability"
    )

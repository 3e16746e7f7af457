"""Single-row model evaluation reports, each including a baseline that always predicts the mean."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import safe_divide
from tillmark.operators.joins import salted_join
from tillmark.operators.ranking import with_position

_RANKED_COLUMNS = ("outcome", "predicted")


def _pairs(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    pairs = predictions.select(
        "customer_id", F.col(label_col).cast("double"), prediction_col
    )
    return pairs.toDF("customer_id", *_RANKED_COLUMNS)


def evaluate_classification(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC (null unless both classes are present) and mean squared error."""
    pairs = _pairs(predictions, label_col, probability_col)
    actual, predicted = map(F.col, _RANKED_COLUMNS)
    auc = None
    if pairs.select(F.min(actual) < F.max(actual)).first()[0]:
        auc = BinaryClassificationEvaluator(
            labelCol="outcome", rawPredictionCol="predicted", numBins=0
        ).evaluate(pairs)
    return pairs.agg(
        F.count("*").alias("customers"),
        F.avg(actual).alias("positive_rate"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((predicted - actual) ** 2).alias("mean_squared_error"),
        F.var_pop(actual).alias("baseline_squared_error"),
    )


def _spearman_correlation(pairs: DataFrame) -> DataFrame:
    """Compute the rank correlation of labels and predictions, giving ties their average rank.

    The data is skewed: half of all customers may have zero spend, and Spark ML would rank all of
    those tied rows in a single task.
    """
    unpivoted = pairs.unpivot("customer_id", list(_RANKED_COLUMNS), "side", "value")
    ranked = with_position(unpivoted, ["value", "customer_id"], ["side"])
    mean_ranks = ranked.groupBy("side", "value").agg(F.avg("position").alias("rank"))
    return (
        salted_join(unpivoted, mean_ranks, ["side", "value"], row_id="customer_id")
        .groupBy("customer_id")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("rank"))).alias(side)
                for side in _RANKED_COLUMNS
            )
        )
        .select(
            safe_divide(
                F.covar_pop(*_RANKED_COLUMNS),
                F.stddev_pop("outcome") * F.stddev_pop("predicted"),
            )
        )
    )


def evaluate_regression(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute Spearman correlation (null if either column is constant) and mean absolute error."""
    pairs = _pairs(predictions, label_col, prediction_col)
    actual, predicted = map(F.col, _RANKED_COLUMNS)
    (mean,) = pairs.select(F.avg(actual)).first()
    (correlation,) = _spearman_correlation(pairs).first()
    return pairs.agg(
        F.count("*").alias("customers"),
        F.lit(correlation).cast("double").alias("spearman_correlation"),
        F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.lit(mean))).alias("baseline_absolute_error"),
    )

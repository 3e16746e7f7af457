"""Logistic regression classifier shared by the churn and loyalty models."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.sources import files
from tillmark.sources.scratch import scratch_folder

log = logging.getLogger(__name__)


def fit_predict_probability(
    df: DataFrame, is_training: Column, label_col: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression on the training rows, and add a ``probability`` to every row.

    ``df`` needs a ``features`` vector of any length and a boolean ``label_col``. The L2 ``penalty``
    is divided by the training row count, so regularisation weakens as the data grows. If the
    training set has only one class, features are uninformative: a warning is logged and every row
    gets the smoothed base rate. Raises ``ValueError`` if a non-empty ``df`` has no training rows.
    """
    num_rows, num_train, num_positive = df.select(
        F.count("*"),
        F.count_if(is_training),
        F.count_if(is_training & F.col(label_col)),
    ).first()
    if num_rows and not num_train:
        raise ValueError(
            f"too little history: there is no example to learn {label_col} from"
        )
    if num_positive in (0, num_train):
        if num_rows:
            log.warning(
                "all %d examples of %s are alike; predicting their rate",
                num_train,
                label_col,
            )
        return df.withColumn("probability", F.lit((num_positive + 1) / (num_train + 2)))
    estimator = LogisticRegression(
        regParam=penalty / num_train,
        standardization=False,
        rawPredictionCol="",
        predictionCol="",
    )
    model = estimator.fit(
        df.where(is_training).withColumn("label", F.col(label_col).cast("double"))
    )
    # Save and reload: a freshly fitted model references its session, which may not be serializable.
    model_path = files.join_path(scratch_folder(df.sparkSession, "model"), label_col)
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(df)
    return scored.withColumn("probability", vector_to_array("probability")[1])

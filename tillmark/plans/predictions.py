"""Train a model and publish its predictions and accuracy report."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmark.learning import loyalty, outlook
from tillmark.plans.warehouse import Warehouse
from tillmark.sources.store import publish_mart

log = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """A model's stored predictions and its one-row accuracy report."""

    predictions: DataFrame
    accuracy: DataFrame


def _publish(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
) -> Backtest:
    published_df = publish_mart(predictions, output, f"{name}_predictions")
    accuracy = publish_mart(evaluate(published_df), output, f"{name}_accuracy", "csv")
    if log.isEnabledFor(logging.INFO):
        log.info("%s accuracy: %s", name, accuracy.first().asDict())
    return Backtest(published_df, accuracy)


def backtest_churn(marts: Warehouse, output: str) -> Backtest:
    """Publish ``churn_predictions`` and ``churn_accuracy``."""
    predictions = outlook.predict_churn(marts.clean_orders)
    return _publish(predictions, outlook.churn_accuracy, output, "churn")


def backtest_customer_value(marts: Warehouse, output: str) -> Backtest:
    """Publish ``customer_value_predictions`` and ``customer_value_accuracy``."""
    predictions = outlook.predict_customer_value(marts.clean_orders)
    return _publish(
        predictions, outlook.customer_value_accuracy, output, "customer_value"
    )


def backtest_loyalty(marts: Warehouse, output: str) -> Backtest:
    """Publish ``loyalty_predictions`` and ``loyalty_accuracy``."""
    predictions = loyalty.predict_loyalty(
        marts.stg_customers,
        marts.clean_orders,
        marts.fct_order_items,
        marts.dim_menu_items,
    )
    return _publish(predictions, loyalty.loyalty_accuracy, output, "loyalty")

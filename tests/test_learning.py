"""Tests that the models outperform their baselines on held-out data, without data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, run_duckdb_sql
from tests.made_up import table
from tillmark.learning import clusters, loyalty, outlook
from tillmark.plans import predictions
from tillmark.plans.warehouse import Warehouse
from tillmark.queries import predictions as queries
from tillmark.queries.definitions import inline_dependencies

OUTCOMES_SQL = """-- uses: clean_orders
    WITH aged AS (
        SELECT *, order_date <= (SELECT max(order_date) FROM clean_orders) - 90 AS is_past
        FROM clean_orders WHERE customer_id IS NOT NULL
    )
    SELECT customer_id, coalesce(sum(total_amount) FILTER (is_past), 0),
        coalesce(sum(total_amount) FILTER (NOT is_past), 0), bool_and(is_past)
    FROM aged GROUP BY customer_id HAVING bool_or(is_past)"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def test_churn_and_value_models_score_all_customers_at_cutoff(spark, source):
    _, outcomes = run_duckdb_sql(inline_dependencies(OUTCOMES_SQL), source)
    churn_rows = queries.predict_churn(spark, source).collect()
    value_rows = queries.predict_customer_value(spark, source).collect()
    assert_rows_equal(
        [row[:2] for row in churn_rows], [(row[0], row[3]) for row in outcomes]
    )
    assert_rows_equal([row[:3] for row in value_rows], [row[:3] for row in outcomes])
    assert all(0 <= row.churn_probability <= 1 for row in churn_rows)
    assert all(0 <= row.predicted_spend < float("inf") for row in value_rows)


def test_loyalty_model_scores_all_segmented_customers_with_orders(spark, source):
    sql = """-- uses: dim_customers
        SELECT customer_id, segment_id = 3, customer_id % 5 = 0 FROM dim_customers
        WHERE segment_id IS NOT NULL AND first_order IS NOT NULL"""
    scored = queries.predict_loyalty(spark, source).collect()
    assert_rows_equal(
        [row[:3] for row in scored], run_duckdb_sql(inline_dependencies(sql), source)[1]
    )
    assert all(0 <= row.loyal_probability <= 1 for row in scored)


def test_clusters_include_all_rfm_scored_customers(spark, source):
    sql = (
        "-- uses: rfm_segments\nSELECT customer_id, r, f, m, segment FROM rfm_segments"
    )
    clustered = queries.rfm_clusters(spark, source).collect()
    assert_rows_equal(
        [row[:5] for row in clustered],
        run_duckdb_sql(inline_dependencies(sql), source)[1],
    )
    assert all(row.cluster_id in range(7) for row in clustered)


def test_churn_backtest(spark, medium, tmp_path):
    scored, metrics = predictions.backtest_churn(
        Warehouse(spark, medium), str(tmp_path)
    )
    pdf, report = scored.toPandas(), metrics.first()
    auc = area_under_roc(pdf.churned, pdf.churn_probability)
    brier_score = ((pdf.churn_probability - pdf.churned) ** 2).mean()
    baseline = pdf.churned.var(ddof=0)
    assert auc >= 0.8
    assert brier_score <= 0.8 * baseline
    assert report[2:] == pytest.approx((auc, brier_score, baseline))


def test_customer_value_backtest(spark, medium, tmp_path):
    scored, metrics = predictions.backtest_customer_value(
        Warehouse(spark, medium), str(tmp_path)
    )
    pdf = scored.toPandas()
    actual = pdf.actual_spend.astype(float)
    predicted = pdf.predicted_spend
    correlation = actual.rank().corr(predicted.rank())
    mae, baseline = (
        (actual - estimate).abs().mean() for estimate in (predicted, actual.mean())
    )
    assert correlation >= 0.5
    assert mae < baseline
    assert metrics.first()[1:] == pytest.approx((correlation, mae, baseline))


def test_loyalty_holdout(spark, medium, tmp_path):
    scored, metrics = predictions.backtest_loyalty(
        Warehouse(spark, medium), str(tmp_path)
    )
    holdout = scored.where("is_holdout").toPandas()
    auc = area_under_roc(holdout.is_loyal, holdout.loyal_probability)
    assert auc >= 0.62
    assert metrics.first().area_under_roc == pytest.approx(auc)


def test_orders_after_cutoff_do_not_leak_into_predictions(spark, small):
    orders = Warehouse(spark, small).clean_orders
    age = F.datediff(F.lit(orders.select(F.max("order_date")).first()[0]), "order_date")
    altered_orders = orders.withColumn(
        "customer_id", F.col("customer_id") + (age < 90).cast("int")
    )
    for predict in (outlook.predict_churn, outlook.predict_customer_value):
        original = predict(orders)
        altered = predict(altered_orders)
        label_cols = ("churned", "actual_spend")
        assert_rows_equal(
            original.drop(*label_cols), altered.drop(*label_cols), tolerance=1e-6
        )


def test_holdout_labels_do_not_leak_into_predictions(spark, small):
    marts = Warehouse(spark, small)
    relabelled = F.when(F.col("customer_id") % 5 == 0, F.col("segment_id") % 4 + 1)
    variants = marts.stg_customers, marts.stg_customers.withColumn(
        "segment_id", F.coalesce(relabelled, "segment_id")
    )
    inputs = marts.clean_orders, marts.fct_order_items, marts.dim_menu_items
    original, altered = (
        loyalty.predict_loyalty(df, *inputs).drop("is_loyal") for df in variants
    )
    assert_rows_equal(original, altered, tolerance=1e-6)


def test_models_train_on_120_days_of_history(spark):
    # Each customer spends 3.00 a day; customers with odd IDs churn within the first two weeks.
    orders = (
        spark.range(120 * 40)
        .selectExpr("id % 40 customer_id", "int(id div 40) day", "3.00 total_amount")
        .where("customer_id % 2 = 0 or day <= customer_id % 14")
        .withColumn("order_date", F.expr("date_add(date'2024-01-01', day)"))
    )
    churn_rows = outlook.predict_churn(orders).collect()
    assert all(abs(row.churn_probability - row.churned) < 0.25 for row in churn_rows)
    value_rows = outlook.predict_customer_value(orders).collect()
    assert len(value_rows) == 40
    assert all(
        abs(row.predicted_spend - float(row.actual_spend)) < 40 for row in value_rows
    )


def test_insufficient_history_raises(spark):
    orders = table(
        spark,
        "customer_id long, order_date date, total_amount decimal(10,2)",
        (1, "2024-01-01", None),
        (2, "2024-03-31", "3.00"),
    )
    with pytest.raises(ValueError, match="too little history"):
        outlook.predict_churn(orders)


def test_loyalty_model_uses_rare_features_at_high_cardinality(spark):
    customer_orders = spark.range(1, 6001).selectExpr(
        *(f"id {name}" for name in ("customer_id", "order_id")),
        "id div 5 menu_item_id",
        "2 + id div 5 % 2 segment_id",
        *(f"date'2024-01-01' {name}" for name in ("join_date", "order_date")),
        *(
            f"string(null) {name}"
            for name in ("order_time", "payment_type_lower", "promo_id")
        ),
    )
    scored = loyalty.predict_loyalty(
        customer_orders.select("customer_id", "segment_id", "join_date"),
        customer_orders,
        customer_orders.select("order_id", "menu_item_id"),
        spark.range(1201).selectExpr("id menu_item_id", "'Tea' category"),
    )
    scores_by_label = (
        scored.where("customer_id < 6000")
        .toPandas()
        .groupby("is_loyal")
        .loyal_probability
    )
    assert scores_by_label.min()[True] > scores_by_label.max()[False] + 0.01


def test_clusters_converge_with_low_inertia(spark, medium):
    pdf = queries.rfm_clusters(spark, medium).toPandas()
    points = np.log1p(pdf[["r", "f", "m"]].astype(float).to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster_id) == set(range(7))
    centroids = np.array([points[pdf.cluster_id == n].mean(axis=0) for n in range(7)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.98
    assert distances[pdf.index, pdf.cluster_id].sum() <= 0.25 * (points**2).sum()


def test_identical_points_share_cluster_in_small_dataset(spark):
    metrics = table(
        spark, "r int, f long, m decimal(20,2)", *[(1, 2, 3), (9, 2, 3)] * 4
    )
    assert clusters.assign_rfm_clusters(metrics).distinct().count() == 2

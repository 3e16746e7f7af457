"""Recency, frequency and monetary value (RFM) measures, quintile scores and marketing segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import to_cents, null_to_zero
from tillmark.operators.ranking import with_position
from tillmark.operators.totals import customer_totals
from tillmark.sources.scratch import checkpoint

MEASURES = ("r", "f", "m")
EDGE_PERCENTS = (20, 40, 60, 80)


def with_rfm_measures(totals: DataFrame) -> DataFrame:
    """Add ``r``, ``f`` and ``m`` to the ``customer_totals`` rows of customers with a dated order.

    Recency is relative to the day after the latest order in the whole dataset. ``totals`` is
    read several times downstream, so it should be materialized first.
    """
    (latest_day,) = totals.select(F.unix_date(F.max("last_order"))).first()
    return totals.dropna(subset=["customer_id", "last_order"]).withColumns(
        {
            "r": F.lit(latest_day).cast("int") + 1 - F.unix_date("last_order"),
            "f": F.col("total_orders"),
            "m": null_to_zero("total_spend"),
        }
    )


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute days since last order, order count and spend per customer with a dated order."""
    totals = checkpoint(customer_totals(orders).drop("first_order", "priced_orders"))
    return with_rfm_measures(totals).select("customer_id", *MEASURES)


def _sort_values() -> dict[str, Column]:
    """Return the three measures as integers so that they can share one sort."""
    return {"r": F.col("r").cast("bigint"), "f": F.col("f"), "m": to_cents("m")}


def quintile_boundaries(
    customers: DataFrame, measures: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the last customer in each of the four lower quintiles, per measure and group."""
    values = customers.withColumns(dict(measures)).unpivot(
        [*within, "customer_id"], list(measures), "measure", "value"
    )
    cutoffs = F.array(
        *(F.expr(f"(group_size - 1) * {pct} div 100 + 1") for pct in EDGE_PERCENTS)
    )
    return (
        with_position(
            values, order_by=["value", "customer_id"], group_by=[*within, "measure"]
        )
        .where(F.array_contains(cutoffs, F.col("position")))
        .withColumn("end", F.explode(cutoffs))
        .where(F.col("end") == F.col("position"))
        .select(*within, "measure", "value", "customer_id")
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add exact quintile scores from 1 to 5, and their concatenation as ``rfm_score``.

    Recency and spend are binned at interpolated quantiles, so equal values get equal scores; a
    recency of 5 is the most recent. Frequency has too many ties for that and is binned by rank,
    with ties broken by customer id.

    No value lies between an interpolated edge and the observation at or below it. Twelve
    observations therefore determine all scores, and scoring itself needs no shuffle.
    """
    values = _sort_values()
    bins = {measure: F.lit(1) for measure in MEASURES}
    for measure, boundary, customer_id in quintile_boundaries(
        metrics, values
    ).collect():
        is_above = values[measure] > boundary
        if measure == "f":
            is_above |= (values[measure] == boundary) & (
                F.col("customer_id") > customer_id
            )
        bins[measure] += is_above.cast("int")
    scores = {"r_score": 6 - bins["r"], "f_score": bins["f"], "m_score": bins["m"]}
    rfm_score = F.concat(*(F.col(score).cast("string") for score in scores))
    return metrics.withColumns(scores).withColumn("rfm_score", rfm_score)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add the marketing ``segment`` using the first matching recency and frequency rule."""
    r, f = F.col("r_score"), F.col("f_score")
    return scores.withColumn(
        "segment",
        F.when((r == 5) & (f == 5), "VIP")
        .when((r >= 4) & (f >= 4), "Champion")
        .when((r >= 4) & (f <= 2), "Recent/New")
        .when(r.between(2, 3) & (f >= 4), "Loyal Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost")
        .otherwise("Potential Loyalists"),
    )


def segment_buyers(orders: DataFrame) -> DataFrame:
    """Compute RFM measures, scores and segments for every customer with a dated order."""
    return rfm_segments(rfm_scores(rfm_metrics(orders)))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the count and share of customers in each non-empty segment."""
    counts = segments.groupBy("segment").agg(F.count("*").alias("customers"))
    total_customers = counts.select(F.sum("customers")).scalar()
    return counts.withColumn("share", F.col("customers") / total_customers)


def approx_rfm_edges(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each measure's quintile edges without a sort, within ``1 / accuracy`` in rank."""
    quantiles = [pct / 100 for pct in EDGE_PERCENTS]
    edges = [
        F.percentile_approx(F.col(measure).cast("double"), quantiles, accuracy).alias(
            measure
        )
        for measure in MEASURES
    ]
    edges_by_percent = F.map_from_arrays(F.lit(list(EDGE_PERCENTS)), "edges")
    return (
        metrics.agg(F.count("*").alias("customers"), *edges)
        .unpivot("customers", list(MEASURES), "metric", "edges")
        .select(
            "metric", F.explode(edges_by_percent).alias("percent", "edge"), "customers"
        )
    )

"""Jobs that write tables, read them back and return their contents or a summary."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import cohorts, migration, sketches
from tillmark.plans import cataloguing, publishing, refresh, star_schema
from tillmark.plans.warehouse import StoredWarehouse, open_warehouse
from tillmark.sources.catalog import Namespace
from tillmark.sources.scratch import scratch_folder, scratch_namespace
from tillmark.sources.store import publish_mart
from tillmark.vocabulary import EXPORT_DATE


def _ensure_order_fact(spark: SparkSession, source: str, output: str) -> str:
    """Return the location of ``fct_orders``, writing it to ``output`` if ``source`` is raw."""
    warehouse = open_warehouse(spark, source)
    if isinstance(warehouse, StoredWarehouse):
        return source
    publish_mart(warehouse.fct_orders, output, "fct_orders")
    return output


def _publish(
    spark: SparkSession, source: str, output: str | None, name: str
) -> DataFrame:
    output = output or scratch_folder(spark, name)
    return publishing.publish(
        spark, _ensure_order_fact(spark, source, output), output, name
    )


def build_star_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the ten fact and dimension tables and return their row counts and control totals."""
    return star_schema.build_star_schema(
        spark, source, output or scratch_folder(spark, "marts")
    )


def refresh_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build, test and publish the warehouse, and return the row count of each output.

    The pipeline runs in two passes. The first stops once the marts are written, and the second
    resumes from there just as it would after a failure.
    """
    output = output or scratch_folder(spark, "warehouse")
    refresh.refresh_warehouse(
        spark, source, output, EXPORT_DATE, stop_after=refresh.STAR_SCHEMA
    )
    refresh.refresh_warehouse(spark, source, output, EXPORT_DATE)
    return refresh.output_row_counts(spark, output)


def document_warehouse(
    spark: SparkSession, source: str, target: Namespace | None = None
) -> DataFrame:
    """Write the marts and their descriptions to a catalog and return the data dictionary."""
    target = target or scratch_namespace(spark, "marts")
    return cataloguing.document_warehouse(open_warehouse(spark, source), target)


def publish_promo_lift(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each promotion's order volume, order value and basket size."""
    return _publish(spark, source, output, "mart_campaign_lift")


def publish_cohort_retention(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the cohort retention matrix and return its cells."""
    return cohorts.retention_cells(
        _publish(spark, source, output, "mart_cohort_retention")
    )


def publish_customer_ltv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each buyer's order value, frequency and lifespan."""
    return _publish(spark, source, output, "mart_ltv")


def publish_rfm_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each buyer's RFM scores and marketing segment."""
    return _publish(spark, source, output, "mart_rfm")


def rfm_segment_migration(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each buyer's monthly segment history and count transitions between segments."""
    return migration.segment_migration(
        _publish(spark, source, output, "mart_rfm_history")
    )


def significance_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test each promotion against the control at customer grain, and save the results as CSV."""
    return _publish(spark, source, output, "significance_testing_results")


def assumption_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and return spread, skewness and normality per group; also write Levene's test."""
    output = output or scratch_folder(spark, "assumptions")
    warehouse_path = _ensure_order_fact(spark, source, output)
    summary, _ = publishing.publish_assumption_checks(spark, warehouse_path, output)
    return summary


def customer_dashboard_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each customer's cohort, lifetime metrics, RFM segment and seasonal flag."""
    output = output or scratch_folder(spark, "profile")
    return publishing.publish_from(
        open_warehouse(spark, source), output, "mart_customer_profile"
    )


def approx_active_buyers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write buyer sketches by store and month, and use them to estimate distinct buyers."""
    output = output or scratch_folder(spark, "sketches")
    sketch_df = publishing.publish_from(
        open_warehouse(spark, source), output, "mart_buyer_sketches"
    )
    return sketches.approx_active_buyers(sketch_df)

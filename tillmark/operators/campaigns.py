"""Campaign attribution metrics: lift, trial, conversion and spillover.

Impressions and orders are aggregated by day into one timeline per customer. Cost scales with the
sum of their row counts rather than the product, even when both are skewed towards one customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import is_midnight, month_start
from tillmark.functions.numbers import (
    to_cents,
    cents_sum,
    from_cents,
    money_per_count,
    null_to_zero,
    safe_divide,
)
from tillmark.functions.text import segment_name
from tillmark.operators.joins import split_join
from tillmark.operators.totals import customer_totals, daily_totals, totals_from_day

ATTRIBUTION_DAYS = 30


def _exposure_day() -> Column:
    return F.col("exposure_date").cast("date")


def _weighted_sum_cents(weight: Column) -> Column:
    """Return the weighted sum of ``cents`` as a decimal, since it can overflow 64 bits."""
    return F.sum(weight.cast("decimal(18,0)") * F.col("cents"))


def pre_post_exposure_lift(
    orders: DataFrame, exposures: DataFrame, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Compute each customer's post-impression spend minus their pre-impression spend.

    Orders are treated as placed at 00:00 on their date and count once per impression. The post
    window runs from the impression to ``window_days`` later, inclusive; the pre window covers
    orders less than ``window_days`` earlier. Only customers with orders in both are included.
    """
    exposure_ts = F.col("exposure_date")
    impressions = exposures.select(
        "customer_id",
        _exposure_day().alias("day"),
        is_midnight(exposure_ts).alias("at_midnight"),
    )
    purchases = orders.select(
        "customer_id", F.col("order_date").alias("day"), "total_amount"
    )
    timeline = (
        purchases.unionByName(impressions, allowMissingColumns=True)
        .dropna(subset=["customer_id", "day"])
        .groupBy("customer_id", F.unix_date("day").alias("day"))
        .agg(
            F.bool_or(F.col("at_midnight").isNull()).alias("has_order"),
            cents_sum("total_amount").alias("cents"),
            F.count("at_midnight").alias("ads"),
            F.count_if("at_midnight").alias("midnight_ads"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("day")

    def cumulative_ads(offset: int) -> Column:
        return null_to_zero(
            F.sum("ads").over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    ads_by_midnight = cumulative_ads(-1) + F.col("midnight_ads")
    earlier_ads = F.col("earlier_ads")
    later_ads = F.col("later_ads")
    return (
        timeline.withColumns(
            {
                "earlier_ads": ads_by_midnight - cumulative_ads(-window_days - 1),
                "later_ads": cumulative_ads(window_days - 1) - ads_by_midnight,
            }
        )
        .where("has_order")
        .groupBy("customer_id")
        .agg(
            from_cents(_weighted_sum_cents(F.nullifzero(earlier_ads))).alias("after"),
            from_cents(_weighted_sum_cents(F.nullifzero(later_ads))).alias("before"),
            ((F.max(earlier_ads) > 0) & (F.max(later_ads) > 0)).alias("has_both_sides"),
        )
        .where("has_both_sides")
        .select(
            "customer_id",
            F.col("after").alias("spend_after_ad"),
            F.col("before").alias("spend_before_ad"),
            (F.col("after") - F.col("before")).alias("incremental_lift"),
        )
    )


def segment_trial_rate(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    exposures: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Compute the share of exposed customers who ever bought each campaign's item, by segment."""
    # Only promoted items and known campaigns are collected, so ``campaigns`` bounds the set sizes.
    promoted_items_by_order = (
        lines.join(campaigns, "menu_item_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("menu_item_id").alias("items"))
    )
    items_by_customer = (
        orders.join(promoted_items_by_order, "order_id")
        .select("customer_id", F.explode("items").alias("item"))
        .groupBy("customer_id")
        .agg(F.collect_set("item").alias("tried"))
    )
    campaigns_by_customer = (
        exposures.join(campaigns, "campaign_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.collect_set("campaign_id").alias("seen"))
    )
    return (
        customers.join(campaigns_by_customer, "customer_id")
        .join(items_by_customer, "customer_id", "left")
        .select("segment_id", "tried", F.explode("seen").alias("campaign_id"))
        .join(campaigns, "campaign_id")
        .groupBy("campaign_id", "segment_id", segment_name().alias("segment_name"))
        .agg(
            F.count("*").alias("exposed_customers"),
            F.count_if(F.array_contains("tried", F.col("menu_item_id"))).alias(
                "trial_customers"
            ),
        )
        .withColumn("trial_rate", safe_divide("trial_customers", "exposed_customers"))
        .orderBy("campaign_id", F.desc("trial_rate"), "segment_id")
    )


def campaign_window_revenue(
    orders: DataFrame, exposures: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Sum revenue in each campaign's inclusive date range, for ever- and never-exposed buyers."""
    # Explode each campaign into months to turn the range join into an equi-join.
    months = F.sequence(
        month_start("start_date"), "end_date", F.expr("interval 1 month")
    )
    campaign_months = campaigns.where(F.col("start_date") <= F.col("end_date")).select(
        "campaign_id", "start_date", "end_date", F.explode(months).alias("month")
    )
    customer_spend = (
        orders.withColumn("month", month_start("order_date"))
        .join(campaign_months, "month")
        .where(F.col("order_date").between(F.col("start_date"), F.col("end_date")))
        .groupBy("campaign_id", "customer_id")
        .agg(
            cents_sum("total_amount").alias("cents"),
            F.count("total_amount").alias("priced"),
        )
    )
    exposure_counts = exposures.groupBy("campaign_id", "customer_id").agg(
        F.count("*").alias("ads")
    )
    exposure_group = F.when(F.col("ads") > 0, "Exposed").otherwise("Not Exposed")
    return (
        customer_spend.join(exposure_counts, ["campaign_id", "customer_id"], "left")
        .groupBy("campaign_id", exposure_group.alias("exposure_group"))
        .agg(
            F.count("customer_id").alias("num_customers"),
            from_cents(F.sum("cents")).alias("total_revenue"),
            money_per_count(F.sum("cents"), F.sum("priced")).alias(
                "avg_revenue_per_order"
            ),
        )
    )


def channel_conversion(orders: DataFrame, exposures: DataFrame) -> DataFrame:
    """Compute average orders and revenue on or after the first impression date, by channel.

    Averages are taken at the (customer, campaign, channel) grain. Rows with no purchases count as
    zero in the order average and are excluded from the revenue average.
    """
    first_exposures = exposures.groupBy("customer_id", "campaign_id", "channel").agg(
        F.min(_exposure_day()).alias("day")
    )
    return (
        totals_from_day(first_exposures, daily_totals(orders), ["orders", "cents"])
        .groupBy("channel")
        .agg(
            F.count_distinct("customer_id").alias("customers_in_channel"),
            F.avg(null_to_zero("orders")).alias("avg_orders_after"),
            (F.avg("cents") / 100).alias("avg_revenue_after"),
        )
    )


def exposure_frequency_conversion(orders: DataFrame, exposures: DataFrame) -> DataFrame:
    """Compute conversion (an order on or after the first exposure date) by exposure frequency."""
    exposure_counts = exposures.groupBy("customer_id", "campaign_id").agg(
        F.count("*").alias("exposure_count"), F.min(_exposure_day()).alias("day")
    )
    # Keep the earliest campaign per customer and exposure count: if any converts, that one does.
    first_exposures = exposure_counts.groupBy("customer_id", "exposure_count").agg(
        F.min("day").alias("day")
    )
    return (
        first_exposures.join(customer_totals(orders), "customer_id", "left")
        .groupBy("exposure_count")
        .agg(
            F.count("customer_id").alias("customers_in_bucket"),
            F.count_if(F.col("last_order") >= F.col("day")).alias("converters"),
        )
        .withColumn("conversion_rate", safe_divide("converters", "customers_in_bucket"))
        .orderBy("exposure_count")
    )


def _revenue_after_impressions(
    orders: DataFrame, lines: DataFrame, exposures: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Sum non-promoted line revenue per campaign, counted once per prior or same-day impression.

    Each customer has one timeline for total revenue (``item`` is null) and one per promoted item.
    Each impression contributes the total revenue minus the revenue from its campaign's item.
    """
    promoted_items = campaigns.select(
        "menu_item_id", F.col("menu_item_id").alias("item")
    ).distinct()
    timeline_keys = F.explode(F.array_distinct(F.array(F.lit(None), "item")))
    daily_revenue = (
        split_join(lines, orders, "order_id")
        .join(promoted_items, "menu_item_id", "left")
        .withColumn("cents", to_cents("line_total"))
        .withColumn("item", timeline_keys)
        .groupBy("customer_id", "item", F.col("order_date").alias("day"))
        .agg(F.sum("cents").alias("cents"))
    )
    impressions = (
        exposures.groupBy("customer_id", "campaign_id", _exposure_day().alias("day"))
        .agg(F.count("*").alias("ads"))
        .join(
            campaigns.select("campaign_id", F.col("menu_item_id").alias("item")),
            "campaign_id",
        )
        .withColumn("item", timeline_keys)
    )
    weight = F.when(F.col("item").isNull(), F.col("ads")).otherwise(-F.col("ads"))
    return (
        totals_from_day(impressions, daily_revenue, ["cents"], split_by=["item"])
        .groupBy("campaign_id")
        .agg(_weighted_sum_cents(weight).alias("cents"))
    )


def spillover_revenue(
    orders: DataFrame, lines: DataFrame, exposures: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute average post-exposure spend per buyer on items the campaign doesn't promote.

    An order counts once for each impression on or before its date. Unexposed buyers have no such
    orders, so their average is zero.
    """
    buyers = orders.select("customer_id").dropna().distinct()
    reach = (
        exposures.select("customer_id", "campaign_id")
        .distinct()
        .join(buyers, "customer_id")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("exposed"))
    )
    exposed_count = null_to_zero("exposed")
    revenue = _revenue_after_impressions(orders, lines, exposures, campaigns)
    avg_revenue = F.when(
        F.col("exposure_group") == "Exposed", money_per_count("cents", "buyers")
    )
    return (
        campaigns.join(reach, "campaign_id", "left")
        .join(revenue, "campaign_id", "left")
        .select(
            "campaign_id",
            "cents",
            exposed_count.alias("Exposed"),
            (buyers.select(F.count("*")).scalar() - exposed_count).alias("NotExposed"),
        )
        .unpivot(["campaign_id", "cents"], None, "exposure_group", "buyers")
        .where(F.col("buyers") > 0)
        .select(
            "campaign_id",
            "exposure_group",
            null_to_zero(avg_revenue).alias("avg_non_promoted_revenue"),
        )
    )

"""Gross margin and days of inventory cover for menu items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.numbers import cents_sum, from_cents, null_to_zero, safe_divide
from tillmark.operators.joins import salt_count, split_join
from tillmark.operators.shuffles import merge_by_key, spread, task_count

COVER_DAYS = 28


def menu_item_margins(
    orders: DataFrame, lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return units sold, pre-discount revenue, cost of goods and margin for each staged menu item.

    Only lines with a matching order, a positive quantity and a non-null total are counted. The
    margin is null for items without a cost.
    """
    valid_lines = lines.where((F.col("quantity") > 0) & F.isnotnull("line_total"))
    sales = (
        split_join(valid_lines, orders.select("order_id"), "order_id", "left_semi")
        .groupBy("menu_item_id")
        .agg(
            cents_sum("quantity").alias("hundredths"),
            cents_sum("line_total").alias("cents"),
        )
    )
    units = from_cents(null_to_zero("hundredths"))
    revenue = from_cents(null_to_zero("cents"))
    cost = units * F.col("cost")
    return menu.join(sales, "menu_item_id", "left").select(
        "menu_item_id",
        "item_name",
        "category",
        units.alias("units_sold"),
        revenue.alias("revenue"),
        cost.alias("cost_of_goods"),
        (revenue - cost).alias("gross_margin"),
        safe_divide(revenue - cost, revenue).alias("margin_rate"),
    )


def inventory_stock_cover(
    inventory: DataFrame, orders: DataFrame, lines: DataFrame, days: int = COVER_DAYS
) -> DataFrame:
    """Return stock on hand, recent sales and days of cover per store, item and snapshot date.

    Sales sum the positive quantities in the ``days`` before the snapshot. Duplicate snapshots keep
    the lowest quantity, and negative stock gives zero cover. Snapshots and daily sales are unioned
    into one window per store and item, bounded by the date range, which avoids a range join. Each
    stage's task count scales with the size of the input tables.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    store_item_key = ["location_id", "menu_item_id"]
    num_tasks = task_count(inventory, orders, lines)
    dated_orders = orders.select(
        "order_id",
        F.col("store_location_id").alias("location_id"),
        F.unix_date("order_date").alias("day"),
    ).dropna()
    valid_lines = lines.where(F.col("quantity") > 0)
    sales = (
        split_join(valid_lines, spread(dated_orders, num_tasks, "order_id"), "order_id")
        .select(*store_item_key, "day", "quantity")
        # Salt the daily aggregation to avoid skew on busy days. The window adds up the partial sums.
        .withColumn("part", F.spark_partition_id() % salt_count(lines))
        .transform(spread, num_tasks, *store_item_key, "day", "part")
        .groupBy(*store_item_key, "day", "part")
        .agg(cents_sum("quantity").alias("hundredths"))
    )
    snapshots = merge_by_key(
        inventory, [*store_item_key, "snapshot_date"], {"on_hand_qty": F.min}, num_tasks
    )
    store_item_window = Window.partitionBy(*store_item_key).orderBy("day")
    cumulative_sales, sales_before_lookback = (
        null_to_zero(
            F.sum("hundredths").over(
                store_item_window.rangeBetween(Window.unboundedPreceding, -offset)
            )
        )
        for offset in (1, days + 1)
    )
    stock = F.when(F.col("on_hand_qty") < 0, 0).otherwise(F.col("on_hand_qty"))
    return (
        snapshots.withColumn("day", F.unix_date("snapshot_date"))
        .unionByName(sales, allowMissingColumns=True)
        .transform(spread, num_tasks, *store_item_key)
        .withColumn("units_sold", from_cents(cumulative_sales - sales_before_lookback))
        .where(F.isnotnull("snapshot_date"))
        .select(*store_item_key, "snapshot_date", "on_hand_qty", "units_sold")
        .withColumn(
            "days_of_cover", safe_divide(stock.cast("bigint") * days, "units_sold")
        )
    )

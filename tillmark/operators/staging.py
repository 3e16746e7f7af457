"""Staging models that rename and cast raw columns, with one output row per input row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import parse_date, parse_time

ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, store_location_id bigint, promo_id bigint,"
    " order_date date, order_time string, payment_type_lower string, total_amount decimal(10,2)"
)


def _select_and_rename(raw: DataFrame, **columns: Column | str) -> DataFrame:
    return raw.select(*columns.values()).toDF(*columns)


def stg_orders(raw: DataFrame, **more: Column | str) -> DataFrame:
    """Stage orders, parsing dates, lowercasing payment types and clamping negative totals to zero.

    Unparseable dates and times become null; no value fails the job. ``more`` specifies
    additional raw columns to pass through.
    """
    total = F.col("totalamount")
    return _select_and_rename(
        raw,
        order_id="orderid",
        customer_id="customerid",
        store_location_id="locationid",
        promo_id="promoid",
        order_date=parse_date("orderdate"),
        order_time=parse_time("ordertime"),
        payment_type_lower=F.lower("paymenttype"),
        total_amount=F.when(total < 0, 0).otherwise(total).cast("decimal(10,2)"),
        **more,
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Stage order lines, casting their measures to decimals."""
    return _select_and_rename(
        raw,
        order_id="orderid",
        order_item_id="orderitemid",
        menu_item_id="menuitemid",
        quantity=F.col("quantity").cast("decimal(5,2)"),
        price_each=F.col("priceeach").cast("decimal(5,2)"),
        line_total=F.col("linetotal").cast("decimal(10,2)"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Stage loyalty accounts. Names and emails are not trimmed."""
    return _select_and_rename(
        raw,
        customer_id="customerid",
        segment_id="segmentid",
        customer_name="name",
        email="email",
        join_date=F.col("joindate").cast("date"),
        loyalty_points="loyaltypoints",
    )


def stg_customer_segments(raw: DataFrame) -> DataFrame:
    """Stage the lookup table of segment ids and names."""
    return _select_and_rename(raw, segment_id="segmentid", segment_name="segmentname")


def stg_menu_items(raw: DataFrame) -> DataFrame:
    """Stage menu items, including unavailable ones."""
    return _select_and_rename(
        raw,
        menu_item_id="menuitemid",
        item_name="itemname",
        category="category",
        price=F.col("price").cast("decimal(9,2)"),
        cost=F.col("cost").cast("decimal(9,2)"),
        is_available="available",
    )


def stg_store_locations(raw: DataFrame) -> DataFrame:
    """Stage store locations."""
    return _select_and_rename(
        raw,
        location_id="locationid",
        address="address",
        city="city",
        manager_name="managername",
    )


def stg_promotions(raw: DataFrame) -> DataFrame:
    """Stage point-of-sale promotions. Start and end dates are inclusive."""
    return _select_and_rename(
        raw,
        promo_id="promoid",
        promotion_description="description",
        discount_rate="discountrate",
        start_date=F.col("startdate").cast("date"),
        end_date=F.col("enddate").cast("date"),
    )


def stg_order_promotions(raw: DataFrame) -> DataFrame:
    """Stage the bridge table between orders and promotions."""
    return _select_and_rename(raw, order_id="orderid", promo_id="promoid")


def stg_offercampaign(raw: DataFrame) -> DataFrame:
    """Stage marketing campaigns. Unlike for impressions, the channel is not lowercased."""
    return _select_and_rename(
        raw,
        campaign_id="campaignid",
        menu_item_id="menuitemid",
        campaign_name="name",
        target_segment="targetsegment",
        channel="channel",
        discount_rate=F.col("discountrate").cast("decimal(4,2)"),
        start_date=F.col("startdate").cast("date"),
        end_date=F.col("enddate").cast("date"),
    )


def stg_offer_exposures(raw: DataFrame) -> DataFrame:
    """Stage campaign impressions, lowercasing the channel."""
    return _select_and_rename(
        raw,
        exposure_id="exposureid",
        customer_id="customerid",
        campaign_id="campaignid",
        channel=F.lower("channel"),
        exposure_date=F.col("exposureat").cast("timestamp_ntz"),
    )


def stg_experiment_assignments(raw: DataFrame) -> DataFrame:
    """Stage assignments of customers to campaign experiment variants."""
    return _select_and_rename(
        raw,
        customer_id="customerid",
        campaign_id="campaignid",
        variant="variant",
        assignment_time=F.col("assignedat").cast("timestamp_ntz"),
    )


def stg_external_factors(raw: DataFrame) -> DataFrame:
    """Stage weather reports and local events by store and day."""
    return _select_and_rename(
        raw,
        location_id="locationid",
        fact_date=F.col("factdate").cast("date"),
        weather="weather",
        high_temp="hitemp",
        low_temp="lotemp",
        local_event="localevent",
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Stage payment messages of all statuses."""
    return _select_and_rename(
        raw,
        order_id="orderid",
        transaction_ref="txnref",
        payment_method="method",
        amount="amount",
        payment_status="status",
    )


def stg_inventory(raw: DataFrame) -> DataFrame:
    """Stage inventory snapshots by store, item and date."""
    return _select_and_rename(
        raw,
        location_id="locationid",
        menu_item_id="menuitemid",
        snapshot_date=F.col("snapshotdate").cast("date"),
        on_hand_qty="onhandqty",
    )

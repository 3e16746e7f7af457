-- uses: stg_orders
SELECT DISTINCT later.order_id, earlier.order_id AS earlier_order_id
FROM stg_orders AS later
JOIN stg_orders AS earlier
    ON later.order_date = earlier.order_date
    AND later.customer_id IS NOT DISTINCT FROM earlier.customer_id
    AND later.store_location_id IS NOT DISTINCT FROM earlier.store_location_id
    AND later.promo_id IS NOT DISTINCT FROM earlier.promo_id
    AND later.total_amount IS NOT DISTINCT FROM earlier.total_amount
WHERE later.order_id <> earlier.order_id
    AND (
        date_diff('second', earlier.order_time::TIME, later.order_time::TIME) BETWEEN 1 AND 5
        OR (earlier.order_time = later.order_time AND earlier.order_id < later.order_id)
    )

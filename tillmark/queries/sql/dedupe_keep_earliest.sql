-- uses: stg_orders
SELECT *
FROM stg_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_time NULLS LAST, customer_id NULLS LAST, store_location_id NULLS LAST,
        promo_id NULLS LAST, order_date NULLS LAST, payment_type_lower NULLS LAST,
        total_amount NULLS LAST
)

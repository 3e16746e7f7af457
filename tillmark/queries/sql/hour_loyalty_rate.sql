-- uses: stg_customers, clean_orders
WITH buyers AS (
    SELECT customer_id, segment_id, hour(min(order_time::TIME))::INTEGER AS hour_of_day
    FROM clean_orders
    JOIN stg_customers USING (customer_id)
    GROUP BY ALL
)
SELECT hour_of_day, count(*) AS total_new_customers,
    count(*) FILTER (segment_id = 3) AS customers_who_are_now_loyal,
    customers_who_are_now_loyal / total_new_customers AS loyal_rate
FROM buyers
GROUP BY hour_of_day
ORDER BY hour_of_day NULLS FIRST

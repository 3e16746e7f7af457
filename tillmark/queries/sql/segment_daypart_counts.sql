-- uses: segmented_customers, clean_orders
SELECT segment_id, segment_name, strftime(order_date, '%A') AS day_of_week,
    hour(order_time::TIME)::INTEGER AS hour_of_day, count(*) AS order_count
FROM clean_orders
JOIN segmented_customers USING (customer_id)
WHERE segment_id IN (3, 4)
GROUP BY ALL
ORDER BY segment_id, day_of_week NULLS FIRST, hour_of_day NULLS FIRST

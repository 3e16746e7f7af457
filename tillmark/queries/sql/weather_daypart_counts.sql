-- uses: segmented_customers, clean_orders, fct_daily_weather
SELECT segment_id, segment_name, weather, hour(order_time::TIME)::INTEGER AS hour_of_day,
    count(*) AS order_count
FROM clean_orders
JOIN segmented_customers USING (customer_id)
JOIN fct_daily_weather ON location_id = store_location_id AND fact_date = order_date
WHERE segment_id = 3
GROUP BY ALL
ORDER BY weather NULLS FIRST, hour_of_day NULLS FIRST

-- uses: dim_customers, seasonal_buyers
SELECT if(seasonal_orders > 0, 'Seasonal Buyer', 'Baseline Buyer') AS bucket,
    avg(total_orders) AS average_orders, avg(total_spend) AS average_spend
FROM dim_customers
LEFT JOIN seasonal_buyers USING (customer_id)
GROUP BY ALL

-- uses: stg_customers, clean_orders
WITH visits AS (
    SELECT customer_id, order_date - join_date AS age
    FROM clean_orders
    JOIN stg_customers USING (customer_id)
)
SELECT if(age <= 7, '0–7 days', if(age <= 14, '8–14 days', '15–30 days')) AS bucket,
    count(DISTINCT customer_id) AS customers_in_bucket, count(*) AS orders_in_bucket,
    orders_in_bucket / customers_in_bucket AS avg_orders_per_customer
FROM visits
WHERE age BETWEEN 0 AND 30
GROUP BY 1
ORDER BY min(age)

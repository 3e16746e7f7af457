-- uses: clean_orders, fct_campaign_exposures
WITH units AS (
    SELECT customer_id, campaign_id, count(*) AS exposure_count, min(exposure_date)::DATE AS since
    FROM fct_campaign_exposures
    GROUP BY ALL
)
SELECT exposure_count, count(DISTINCT u.customer_id) AS customers_in_bucket,
    count(DISTINCT o.customer_id) AS converters,
    converters / nullif(customers_in_bucket, 0) AS conversion_rate
FROM units AS u
LEFT JOIN clean_orders AS o ON o.customer_id = u.customer_id AND order_date >= since
GROUP BY exposure_count
ORDER BY exposure_count

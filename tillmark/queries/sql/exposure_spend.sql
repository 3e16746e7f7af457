-- uses: stg_orders, stg_offer_exposures
SELECT exposure_id, customer_id, campaign_id, count(*) AS orders_after_ad,
    sum(total_amount)::DECIMAL(20, 2) AS spend_after_ad
FROM (SELECT DISTINCT * FROM stg_offer_exposures)
JOIN (SELECT DISTINCT * FROM stg_orders WHERE order_id IS NOT NULL) USING (customer_id)
WHERE order_date::TIMESTAMP BETWEEN exposure_date AND exposure_date + INTERVAL 30 DAY
GROUP BY ALL

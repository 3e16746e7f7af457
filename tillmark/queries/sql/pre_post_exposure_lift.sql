-- uses: clean_orders, fct_campaign_exposures
WITH pairs AS (
    SELECT customer_id, total_amount, order_date::TIMESTAMP - exposure_date AS gap,
        gap >= INTERVAL 0 DAY AND gap <= INTERVAL 30 DAY AS is_after,
        gap < INTERVAL 0 DAY AND gap > INTERVAL (-30) DAY AS is_before
    FROM clean_orders
    JOIN fct_campaign_exposures USING (customer_id)
)
SELECT customer_id,
    (sum(total_amount) FILTER (is_after))::DECIMAL(20, 2) AS spend_after_ad,
    (sum(total_amount) FILTER (is_before))::DECIMAL(20, 2) AS spend_before_ad,
    (spend_after_ad - spend_before_ad)::DECIMAL(21, 2) AS incremental_lift
FROM pairs
GROUP BY customer_id
HAVING bool_or(is_after) AND bool_or(is_before)

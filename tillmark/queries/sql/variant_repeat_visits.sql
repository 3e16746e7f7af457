-- uses: placements, clean_orders, stg_customers
WITH counted AS (
    SELECT campaign_id, variant, assignments, (
        SELECT count(*)
        FROM clean_orders AS o
        WHERE o.customer_id = p.customer_id AND order_date >= since AND variant IS NOT NULL
    ) AS visits
    FROM placements AS p
    JOIN stg_customers USING (customer_id)
    WHERE segment_id = 3 AND campaign_id IS NOT NULL
)
SELECT campaign_id, variant, count(*) AS loyal_customers_in_variant,
    sum(visits * assignments) / sum(assignments) AS avg_orders_after_exposure
FROM counted
GROUP BY campaign_id, variant

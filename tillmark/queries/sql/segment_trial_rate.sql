-- uses: fct_campaign_exposures, dim_campaigns, segmented_customers, sold_lines
WITH audience AS (
    SELECT DISTINCT campaign_id, segment_id, segment_name, customer_id, EXISTS (
        SELECT 1
        FROM sold_lines AS l
        WHERE l.customer_id = e.customer_id AND l.menu_item_id = k.menu_item_id
    ) AS tried
    FROM fct_campaign_exposures AS e
    JOIN dim_campaigns AS k USING (campaign_id)
    JOIN segmented_customers USING (customer_id)
)
SELECT campaign_id, segment_id, segment_name, count(*) AS exposed_customers,
    count(*) FILTER (tried) AS trial_customers, trial_customers / exposed_customers AS trial_rate
FROM audience
GROUP BY campaign_id, segment_id, segment_name
ORDER BY campaign_id, trial_rate DESC, segment_id NULLS FIRST

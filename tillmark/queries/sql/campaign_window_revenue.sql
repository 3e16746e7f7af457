-- uses: clean_orders, fct_campaign_exposures, dim_campaigns
WITH during AS (
    SELECT campaign_id, customer_id, total_amount, EXISTS (
        SELECT 1
        FROM fct_campaign_exposures AS e
        WHERE e.customer_id = o.customer_id AND e.campaign_id = k.campaign_id
    ) AS saw_it
    FROM clean_orders AS o
    JOIN dim_campaigns AS k ON order_date BETWEEN start_date AND end_date
)
SELECT campaign_id, if(saw_it, 'Exposed', 'Not Exposed') AS exposure_group,
    count(DISTINCT customer_id) AS num_customers,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue, avg(total_amount) AS avg_revenue_per_order
FROM during
GROUP BY ALL

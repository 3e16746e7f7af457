-- uses: clean_orders, fct_campaign_exposures
WITH units AS (
    SELECT customer_id, campaign_id, channel, min(exposure_date)::DATE AS since
    FROM fct_campaign_exposures
    GROUP BY ALL
),
outcomes AS (
    SELECT u.customer_id, campaign_id, channel, count(order_id) AS n, sum(total_amount) AS revenue
    FROM units AS u
    LEFT JOIN clean_orders AS o ON o.customer_id = u.customer_id AND order_date >= since
    GROUP BY ALL
)
SELECT channel, count(DISTINCT customer_id) AS customers_in_channel, avg(n) AS avg_orders_after,
    avg(revenue) AS avg_revenue_after
FROM outcomes
GROUP BY channel

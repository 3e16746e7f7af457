-- uses: buyer_totals, sold_lines, fct_campaign_exposures, dim_campaigns
WITH exposed AS (
    SELECT campaign_id, e.customer_id, coalesce(sum(line_total), 0) AS revenue
    FROM fct_campaign_exposures AS e
    JOIN dim_campaigns AS k USING (campaign_id)
    LEFT JOIN sold_lines AS l
        ON l.customer_id = e.customer_id
        AND l.order_date >= e.exposure_date::DATE
        AND l.menu_item_id IS DISTINCT FROM k.menu_item_id
    GROUP BY ALL
),
everyone AS (
    SELECT customer_id, unnest((SELECT list(campaign_id) FROM dim_campaigns)) AS campaign_id
    FROM buyer_totals
)
SELECT campaign_id, if(revenue IS NULL, 'NotExposed', 'Exposed') AS exposure_group,
    avg(coalesce(revenue, 0)) AS avg_non_promoted_revenue
FROM everyone
LEFT JOIN exposed USING (campaign_id, customer_id)
GROUP BY ALL

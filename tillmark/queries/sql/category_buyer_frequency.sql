-- uses: buyer_totals, sold_lines
WITH labelled AS (
    SELECT total_orders,
        customer_id IN (SELECT customer_id FROM sold_lines WHERE category = 'Seasonal') AS bought
    FROM buyer_totals
)
SELECT if(bought, 'SeasonalBuyer', 'NonSeasonal') AS buyer_type,
    avg(total_orders) AS avg_orders_per_customer, count(*) AS num_customers
FROM labelled
GROUP BY ALL

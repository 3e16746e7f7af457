-- uses: clean_orders
WITH counted AS (
    SELECT promo_id, count(*) OVER (PARTITION BY promo_id, customer_id) AS own_orders
    FROM clean_orders
    WHERE customer_id IS NOT NULL
)
SELECT coalesce(promo_id::VARCHAR, 'No_Promo') AS promo_id, count(*) AS total_orders,
    count(*) FILTER (own_orders > 1) AS repeat_orders, repeat_orders / total_orders AS repeat_share
FROM counted
GROUP BY 1

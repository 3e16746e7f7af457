-- uses: placements, clean_orders
WITH counted AS (
    SELECT customer_id, variant, (
        SELECT count(*)
        FROM clean_orders AS o
        WHERE o.customer_id = p.customer_id AND order_date >= since + 14 AND variant IS NOT NULL
    ) AS n
    FROM placements AS p
),
scored AS (
    SELECT *, sum(n) OVER (PARTITION BY customer_id, variant) AS score FROM counted
)
SELECT variant, count(DISTINCT customer_id) AS customers_in_variant,
    avg(score) AS avg_orders_after_14d
FROM scored
GROUP BY variant

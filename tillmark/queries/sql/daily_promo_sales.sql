-- uses: stg_orders
SELECT order_date, coalesce(promo_id::VARCHAR, 'No_Promo') AS promo_id, count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue, avg(total_amount) AS aov
FROM (SELECT DISTINCT * FROM stg_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY 1, 2

-- uses: clean_orders, store_ltv
SELECT (SELECT s.store_ltv FROM store_ltv AS s) AS ltv, avg(total_amount) AS aov,
    count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders
FROM clean_orders

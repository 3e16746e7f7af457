-- uses: stg_orders, clean_orders
WITH ids AS (
    SELECT 'stg_orders' AS model, order_id FROM stg_orders
    UNION ALL SELECT 'fct_orders', order_id FROM clean_orders
)
SELECT *, count(*) AS row_count FROM ids GROUP BY ALL HAVING count(*) > 1

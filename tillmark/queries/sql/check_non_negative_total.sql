-- uses: clean_orders
WITH totals(model, order_id, customer_id, total_amount) AS (
    SELECT 'raw_orders', orderid, customerid, totalamount FROM raw_orders
    UNION ALL SELECT 'fct_orders', order_id, customer_id, total_amount FROM clean_orders
)
SELECT * FROM totals WHERE total_amount < 0

-- uses: clean_orders, stg_payments
WITH received AS (
    SELECT DISTINCT * FROM stg_payments WHERE payment_status IN ('Settled', 'Refunded')
)
SELECT order_id, total_amount, count(amount) AS payment_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS paid_amount,
    (paid_amount - total_amount)::DECIMAL(21, 2) AS difference,
    if(payment_count = 0, 'unpaid', if(difference < 0, 'underpaid', 'overpaid')) AS finding
FROM clean_orders
LEFT JOIN received USING (order_id)
GROUP BY order_id, total_amount
HAVING difference <> 0

-- uses: segmented_customers, buyer_totals, clean_orders
SELECT customer_id, segment_id, segment_name, total_orders, total_spend,
    ((SELECT max(order_date) FROM clean_orders) - last_order)::INTEGER AS days_since_last_order
FROM segmented_customers
JOIN buyer_totals USING (customer_id)
WHERE segment_name IS NOT NULL
ORDER BY days_since_last_order DESC NULLS LAST, total_orders, customer_id

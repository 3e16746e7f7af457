-- uses: clean_orders, buyer_totals
SELECT date_trunc('month', first_order)::DATE AS cohort_month,
    date_diff('month', date_trunc('month', first_order), date_trunc('month', order_date))::INTEGER
        AS cohort_index,
    count(DISTINCT customer_id) AS total_count
FROM clean_orders
JOIN buyer_totals USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY ALL

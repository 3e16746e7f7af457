-- uses: stg_customers, buyer_totals
SELECT *
FROM stg_customers
LEFT JOIN buyer_totals USING (customer_id)

-- uses: stg_customers, stg_customer_segments
SELECT customer_id, segment_id, segment_name, join_date
FROM stg_customers
LEFT JOIN stg_customer_segments USING (segment_id)

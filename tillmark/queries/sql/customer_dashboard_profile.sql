-- uses: dim_customers, customer_ltv, rfm_segments, seasonal_buyers
SELECT customer_id, segment_id, date_trunc('month', c.first_order)::DATE AS cohort_month,
    c.total_orders, total_spend, aov, monthly_frequency, rfm_score, segment AS rfm_segment,
    seasonal_orders IS NOT NULL AS is_seasonal_buyer
FROM dim_customers AS c
LEFT JOIN customer_ltv USING (customer_id)
LEFT JOIN rfm_segments USING (customer_id)
LEFT JOIN seasonal_buyers USING (customer_id)

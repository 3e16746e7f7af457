-- uses: clean_customer_emails, rfm_segments, seasonal_buyers
SELECT customer_id, email, segment, r AS recency_days, m AS total_spend, seasonal_orders
FROM clean_customer_emails
JOIN rfm_segments USING (customer_id)
JOIN seasonal_buyers USING (customer_id)
WHERE segment IN ('At Risk', 'Lost') AND contains(email, '@')

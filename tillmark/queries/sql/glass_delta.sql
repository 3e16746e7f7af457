-- uses: distribution_summary
SELECT 'Promo ' || test.promo_id || ' vs No_Promo' AS comparison, metric,
    (test.mean - control.mean) / nullif(control.std, 0) AS glass_delta
FROM distribution_summary AS test
JOIN distribution_summary AS control USING (metric)
WHERE control.promo_id = 'No_Promo' AND test.promo_id <> 'No_Promo'

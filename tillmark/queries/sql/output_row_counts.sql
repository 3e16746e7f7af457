-- uses: mart_summary, quality_report, promo_lift, cohort_activity, customer_ltv, rfm_metrics
-- uses: glass_delta
SELECT mart AS output_name, row_count FROM mart_summary
UNION ALL SELECT 'quality_report', count(*) FROM quality_report
UNION ALL SELECT 'mart_campaign_lift', count(*) FROM promo_lift
UNION ALL SELECT 'mart_cohort_retention', count(DISTINCT cohort_month) FROM cohort_activity
UNION ALL SELECT 'mart_ltv', count(*) FROM customer_ltv
UNION ALL SELECT 'mart_rfm', count(*) FROM rfm_metrics
UNION ALL SELECT 'significance_testing_results', count(*) FROM glass_delta

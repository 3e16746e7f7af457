-- uses: fct_experiment_assignments
SELECT customer_id, campaign_id, variant, count(*) AS assignments,
    min(assignment_time)::DATE AS since
FROM fct_experiment_assignments
GROUP BY ALL

-- uses: cohort_activity
WITH grid AS (
    SELECT cohort_month, total_count AS size,
        unnest((SELECT list(DISTINCT cohort_index) FROM cohort_activity)) AS age
    FROM cohort_activity
    WHERE cohort_index = 0
)
SELECT strftime(grid.cohort_month, '%Y-%m') AS cohort_month, 'Month_' || age AS month_column,
    total_count / size AS retention
FROM grid
LEFT JOIN cohort_activity AS a ON a.cohort_month = grid.cohort_month AND a.cohort_index = age

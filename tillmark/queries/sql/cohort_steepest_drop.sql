-- uses: cohort_activity
WITH grid AS (
    SELECT cohort_month, total_count AS size, unnest(generate_series(0, date_diff(
        'month',
        cohort_month,
        (SELECT max(cohort_month + to_months(cohort_index)) FROM cohort_activity)
    )))::INTEGER AS age
    FROM cohort_activity
    WHERE cohort_index = 0
),
steps AS (
    SELECT grid.cohort_month, age, size, coalesce(total_count, 0) AS active,
        lag(active) OVER (PARTITION BY grid.cohort_month ORDER BY age) - active AS lost
    FROM grid
    LEFT JOIN cohort_activity AS a ON a.cohort_month = grid.cohort_month AND a.cohort_index = age
)
SELECT cohort_month, age AS cohort_index, active / size AS retention, lost / size AS retention_drop,
    row_number() OVER (PARTITION BY cohort_month ORDER BY lost DESC, age) = 1 AS is_steepest
FROM steps
WHERE age > 0

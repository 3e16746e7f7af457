-- uses: stg_orders, clean_orders, dedupe_keep_earliest, drop_double_submits
WITH kept AS (
    SELECT 'none' AS rule, * FROM stg_orders
    UNION ALL SELECT 'keep_earliest', * FROM dedupe_keep_earliest
    UNION ALL SELECT 'drop_all_copies', * FROM clean_orders
    UNION ALL SELECT 'drop_double_submits', * FROM drop_double_submits
)
SELECT rules.rule, count(kept.rule) AS order_rows, count(DISTINCT customer_id) AS buyers,
    sum(total_amount)::DECIMAL(20, 2) AS revenue, avg(total_amount) AS aov
FROM unnest(['none', 'keep_earliest', 'drop_all_copies', 'drop_double_submits']) AS rules(rule)
LEFT JOIN kept ON kept.rule = rules.rule
GROUP BY rules.rule

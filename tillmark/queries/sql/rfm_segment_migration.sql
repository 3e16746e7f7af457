-- uses: clean_orders
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS snapshot_month, max(order_date) AS latest
    FROM clean_orders WHERE order_date IS NOT NULL GROUP BY ALL
),
metrics AS (
    SELECT snapshot_month, customer_id, latest + 1 - max(order_date) AS r, count(*) AS f
    FROM months JOIN clean_orders ON order_date <= latest
    WHERE customer_id IS NOT NULL GROUP BY snapshot_month, customer_id, latest
),
sorted AS (
    SELECT snapshot_month, list(r ORDER BY r) AS rs, count(*) AS n FROM metrics GROUP BY ALL
),
fifths AS (
    SELECT *, unnest([1, 2, 3, 4]) * (n - 1) AS fifth FROM sorted
),
-- Five times each interpolated edge, which keeps the arithmetic exact.
edges AS (
    SELECT snapshot_month AS edge_month, fifth // 5 + 1 AS low, fifth % 5 AS part,
        rs[low] * (5 - part) + rs[least(low + 1, n)] * part AS edge
    FROM fifths
),
scored AS (
    SELECT *,
        5 - (SELECT count(*) FROM edges WHERE edge_month = snapshot_month AND edge < 5 * r)
            AS r_score,
        greatest(1, ceil(
            5 * (row_number() OVER (PARTITION BY snapshot_month ORDER BY f, customer_id) - 1)
            / greatest(count(*) OVER (PARTITION BY snapshot_month) - 1, 1)
        )) AS f_score
    FROM metrics
),
history AS (
    SELECT snapshot_month, customer_id,
        CASE
            WHEN r_score = 5 AND f_score = 5 THEN 'VIP'
            WHEN r_score >= 4 AND f_score >= 4 THEN 'Champion'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent/New'
            WHEN r_score IN (2, 3) AND f_score >= 4 THEN 'Loyal Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 THEN 'Lost'
            ELSE 'Potential Loyalists'
        END AS to_segment
    FROM scored
),
moves AS (
    SELECT *, lag(to_segment, 1, 'Not Yet Buyer')
        OVER (PARTITION BY customer_id ORDER BY snapshot_month) AS from_segment
    FROM history
)
SELECT snapshot_month, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL

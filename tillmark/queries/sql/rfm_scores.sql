-- uses: rfm_metrics
WITH sorted AS (
    SELECT list(r ORDER BY r) AS rs, list(m ORDER BY m) AS ms, count(*) AS n FROM rfm_metrics
),
fifths AS (
    SELECT *, unnest([1, 2, 3, 4]) * (n - 1) AS fifth FROM sorted
),
-- Five times each interpolated edge, which keeps the arithmetic exact.
edges AS (
    SELECT fifth // 5 + 1 AS low, least(low + 1, n) AS high, fifth % 5 AS part,
        rs[low] * (5 - part) + rs[high] * part AS r_edge,
        ms[low] * (5 - part) + ms[high] * part AS m_edge
    FROM fifths
),
scored AS (
    SELECT *,
        (5 - (SELECT count(*) FROM edges WHERE r_edge < 5 * r))::INTEGER AS r_score,
        greatest(1, ceil(
            5 * (row_number() OVER (ORDER BY f, customer_id) - 1)
            / greatest(count(*) OVER () - 1, 1)
        ))::INTEGER AS f_score,
        (1 + (SELECT count(*) FROM edges WHERE m_edge < 5 * m))::INTEGER AS m_score
    FROM rfm_metrics
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score FROM scored

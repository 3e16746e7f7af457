-- uses: segmented_customers, sold_lines
WITH mix AS (
    SELECT segment_id, segment_name, category, sum(line_total)::DECIMAL(20, 2) AS category_revenue
    FROM sold_lines
    JOIN segmented_customers USING (customer_id)
    WHERE segment_id IN (3, 4)
    GROUP BY ALL
)
SELECT *,
    category_revenue::DOUBLE / nullif(sum(category_revenue) OVER (PARTITION BY segment_id), 0)
        AS category_share_within_segment
FROM mix
ORDER BY segment_id, category_revenue DESC NULLS LAST, category NULLS FIRST

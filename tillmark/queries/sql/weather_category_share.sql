-- uses: sold_lines, fct_daily_weather
WITH mix AS (
    SELECT weather, category, sum(line_total)::DECIMAL(20, 2) AS revenue
    FROM sold_lines
    JOIN fct_daily_weather ON location_id = store_location_id AND fact_date = order_date
    GROUP BY ALL
)
SELECT *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY weather), 0)
        AS category_share_by_weather
FROM mix
ORDER BY weather NULLS FIRST, category_share_by_weather DESC NULLS LAST, category NULLS FIRST

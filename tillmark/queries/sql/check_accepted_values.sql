-- uses: dim_menu_items, fct_campaign_exposures
WITH strays(model, column_name, bad_value) AS (
    SELECT 'dim_menu_items', 'category', category
    FROM dim_menu_items
    WHERE category NOT IN ('Bakery', 'Coffee', 'Food', 'Tea', 'Chocolate', 'Cold')
    UNION ALL
    SELECT 'fct_campaign_exposures', 'channel', channel
    FROM fct_campaign_exposures
    WHERE channel NOT IN ('app', 'email', 'sms', 'in-store screen')
)
SELECT *, count(*) AS n_records FROM strays GROUP BY ALL

-- uses: fct_orders, fct_order_items, fct_campaign_exposures, fct_experiment_assignments
-- uses: fct_daily_weather, dim_customers, dim_menu_items, dim_campaigns, dim_promotions
-- uses: dim_locations
SELECT mart, row_count, amount_sum::DECIMAL(30, 2) AS amount_sum
FROM (
    SELECT 'fct_orders', count(*), sum(total_amount) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', count(*), sum(line_total) FROM fct_order_items
    UNION ALL SELECT 'dim_customers', count(*), sum(total_spend) FROM dim_customers
    UNION ALL SELECT 'fct_campaign_exposures', count(*), NULL FROM fct_campaign_exposures
    UNION ALL SELECT 'fct_experiment_assignments', count(*), NULL FROM fct_experiment_assignments
    UNION ALL SELECT 'fct_daily_weather', count(*), NULL FROM fct_daily_weather
    UNION ALL SELECT 'dim_menu_items', count(*), NULL FROM dim_menu_items
    UNION ALL SELECT 'dim_campaigns', count(*), NULL FROM dim_campaigns
    UNION ALL SELECT 'dim_promotions', count(*), NULL FROM dim_promotions
    UNION ALL SELECT 'dim_locations', count(*), NULL FROM dim_locations
) AS marts(mart, row_count, amount_sum)

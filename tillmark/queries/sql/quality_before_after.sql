-- uses: stg_orders, clean_orders, fct_order_items, dim_customers, fct_campaign_exposures
-- uses: check_unique, check_orders_deduped, check_order_after_join
SELECT fault, raw_rows::BIGINT AS raw_rows, mart_rows::BIGINT AS mart_rows
FROM (
    SELECT 'repeated_order_id',
        (SELECT coalesce(sum(n_records), 0) FROM check_unique WHERE table_name = 'raw_orders'),
        (SELECT coalesce(sum(row_count), 0) FROM check_orders_deduped WHERE model = 'fct_orders')
    UNION ALL SELECT 'negative_total',
        (SELECT count(*) FROM raw_orders WHERE totalamount < 0),
        (SELECT count(*) FROM clean_orders WHERE total_amount < 0)
    UNION ALL SELECT 'payment_case',
        (SELECT count(*) FROM raw_orders WHERE paymenttype <> lower(paymenttype)),
        (SELECT count(*) FROM clean_orders WHERE payment_type_lower <> lower(payment_type_lower))
    UNION ALL SELECT 'order_before_join',
        (
            SELECT count(*)
            FROM stg_orders JOIN dim_customers USING (customer_id)
            WHERE order_date < join_date
        ),
        (SELECT count(*) FROM check_order_after_join)
    UNION ALL SELECT 'negative_quantity',
        (SELECT count(*) FROM raw_order_items WHERE quantity < 0),
        (SELECT count(*) FROM fct_order_items WHERE quantity < 0)
    UNION ALL SELECT 'orphan_line',
        (SELECT count(*) FROM raw_order_items ANTI JOIN raw_menu_items USING (menuitemid)),
        (SELECT count(*) FROM fct_order_items ANTI JOIN raw_menu_items ON menuitemid = menu_item_id)
    UNION ALL SELECT 'null_email',
        (SELECT count(*) FROM raw_customers WHERE email IS NULL),
        (SELECT count(*) FROM dim_customers WHERE email IS NULL)
    UNION ALL SELECT 'padded_email',
        (SELECT count(*) FROM raw_customers WHERE email LIKE ' %' OR email LIKE '% '),
        (SELECT count(*) FROM dim_customers WHERE email LIKE ' %' OR email LIKE '% ')
    UNION ALL SELECT 'channel_case',
        (SELECT count(*) FROM raw_exposures WHERE channel <> lower(channel)),
        (SELECT count(*) FROM fct_campaign_exposures WHERE channel <> lower(channel))
) AS counts(fault, raw_rows, mart_rows)

-- uses: fct_orders
SELECT coalesce(promo_id::VARCHAR, 'No_Promo') AS promo_id, customer_id,
    (sum(total_amount) * 100)::BIGINT / (100 * count(total_amount)) AS customer_aov,
    avg(total_items_in_basket) AS customer_basket_size
FROM fct_orders
WHERE customer_id IS NOT NULL
GROUP BY 1, 2

-- uses: fct_orders
SELECT coalesce(promo_id::VARCHAR, 'No_Promo') AS promo_id, count(*) AS total_vol,
    avg(total_amount) AS aov, avg(total_items_in_basket) AS basket_density
FROM fct_orders
GROUP BY 1

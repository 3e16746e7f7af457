-- uses: valued_baskets
SELECT if(promo_id IS NULL, 'NoPromo', 'Promo') AS promo_group,
    avg(basket_value) AS avg_basket_value, avg(total_spend) AS avg_total_spend_per_customer,
    avg(total_orders) AS avg_orders_per_customer
FROM valued_baskets
GROUP BY ALL

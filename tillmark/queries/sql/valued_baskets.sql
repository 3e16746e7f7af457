-- uses: sold_lines, buyer_totals
SELECT customer_id, order_id, promo_id, total_orders, total_spend, sum(line_total) AS basket_value
FROM sold_lines
JOIN buyer_totals USING (customer_id)
GROUP BY ALL

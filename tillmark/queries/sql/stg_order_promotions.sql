SELECT DISTINCT orderid AS order_id, promoid AS promo_id
FROM raw_orders
WHERE orderid IS NOT NULL AND promoid IS NOT NULL

SELECT
    orderid AS order_id,
    customerid AS customer_id,
    locationid AS store_location_id,
    promoid AS promo_id,
    CASE
        WHEN orderdate LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(orderdate, ' *\d{4}-\d{1,2}-\d{1,2} *')
            THEN try_strptime(trim(orderdate, ' '), '%Y-%m-%d')
        WHEN regexp_full_match(orderdate, ' *\d{1,2}/\d{1,2}/\d{4} *')
            THEN try_strptime(trim(orderdate, ' '), '%m/%d/%Y')
    END::DATE AS order_date,
    CASE
        WHEN regexp_full_match(ordertime, ' *(\d|[01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
            THEN lpad(trim(ordertime, ' '), 8, '0')
    END AS order_time,
    lower(paymenttype) AS payment_type_lower,
    (CASE WHEN totalamount < 0 THEN 0 ELSE totalamount END)::DECIMAL(10, 2) AS total_amount
FROM raw_orders

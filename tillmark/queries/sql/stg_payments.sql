SELECT orderid AS order_id, txnref AS transaction_ref, method AS payment_method, amount,
    status AS payment_status
FROM raw_payments

SELECT customerid AS customer_id, segmentid AS segment_id, name AS customer_name, email,
    joindate AS join_date, loyaltypoints AS loyalty_points
FROM raw_customers

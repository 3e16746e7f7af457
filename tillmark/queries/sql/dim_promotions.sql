SELECT promoid AS promo_id, description AS promotion_description, discountrate AS discount_rate,
    startdate AS start_date, enddate AS end_date
FROM raw_promotions

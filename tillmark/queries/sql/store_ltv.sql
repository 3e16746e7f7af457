-- uses: customer_ltv
SELECT avg(aov) AS average_aov, avg(monthly_frequency) AS average_monthly_frequency,
    avg(lifespan_months) AS average_lifespan_months,
    average_aov * average_monthly_frequency * average_lifespan_months AS store_ltv
FROM customer_ltv

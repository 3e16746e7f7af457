-- uses: stg_customers
SELECT * REPLACE (nullif(trim(email, ' '), '') AS email)
FROM stg_customers

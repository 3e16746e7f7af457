-- uses: stg_external_factors
SELECT fact_date, * EXCLUDE (fact_date)
FROM stg_external_factors

-- uses: stg_store_locations
SELECT * EXCLUDE (address), address
FROM stg_store_locations

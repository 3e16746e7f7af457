-- uses: stg_offer_exposures
SELECT * FROM stg_offer_exposures

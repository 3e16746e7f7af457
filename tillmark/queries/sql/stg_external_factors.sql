SELECT locationid AS location_id, factdate AS fact_date, weather, hitemp AS high_temp,
    lotemp AS low_temp, localevent AS local_event
FROM raw_external_factors

SELECT exposureid AS exposure_id, customerid AS customer_id, campaignid AS campaign_id,
    lower(channel) AS channel, exposureat AS exposure_date
FROM raw_exposures

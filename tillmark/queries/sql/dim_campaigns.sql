SELECT campaignid AS campaign_id, name AS campaign_name, targetsegment AS target_segment, channel,
    discountrate AS discount_rate, startdate AS start_date, enddate AS end_date,
    menuitemid AS menu_item_id
FROM raw_campaigns

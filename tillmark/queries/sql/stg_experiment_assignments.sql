SELECT customerid AS customer_id, campaignid AS campaign_id, variant, assignedat AS assignment_time
FROM raw_assignments

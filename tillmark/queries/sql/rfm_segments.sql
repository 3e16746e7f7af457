-- uses: rfm_scores
SELECT *,
    CASE
        WHEN rfm_score SIMILAR TO '55.' THEN 'VIP'
        WHEN rfm_score SIMILAR TO '[45][45].' THEN 'Champion'
        WHEN rfm_score SIMILAR TO '[45][12].' THEN 'Recent/New'
        WHEN rfm_score SIMILAR TO '[23][45].' THEN 'Loyal Customers'
        WHEN rfm_score SIMILAR TO '[12][345].' THEN 'At Risk'
        WHEN rfm_score SIMILAR TO '[12][12].' THEN 'Lost'
        ELSE 'Potential Loyalists'
    END AS segment
FROM rfm_scores

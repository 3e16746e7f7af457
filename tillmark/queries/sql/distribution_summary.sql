-- uses: customer_grain_metrics
WITH observations AS (
    SELECT promo_id, unnest(['customer_aov', 'customer_basket_size']) AS metric,
        unnest([customer_aov, customer_basket_size]) AS x
    FROM customer_grain_metrics
),
centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY promo_id, metric) AS d FROM observations
)
SELECT promo_id, metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
    CASE WHEN min(x) < max(x) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness
FROM centred
GROUP BY promo_id, metric

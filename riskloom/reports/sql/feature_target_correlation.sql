SELECT feature, count(value) AS n_values,
       avg(value) FILTER (target = 1) AS mean_fraud,
       avg(value) FILTER (target = 0) AS mean_honest,
       CASE WHEN max(value) - min(value) >= 1e-9
             AND count(DISTINCT target) FILTER (value IS NOT NULL) > 1
            THEN corr(value, target) END AS correlation
FROM (${feature_values})
WHERE split = 'train'
GROUP BY feature

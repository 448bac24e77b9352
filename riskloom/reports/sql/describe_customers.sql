WITH summary AS (
    SELECT name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, list(x ORDER BY x) AS sorted
    FROM (UNPIVOT (${customer_activity}) ON COLUMNS(*) INTO NAME name VALUE x)
    GROUP BY name
),
cells AS (
    SELECT name,
           unnest(['count', 'null_count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max'])
               AS statistic,
           unnest([n, 0, mean, std, sorted[1], sorted[1 + (n + 1) // 4], sorted[1 + n // 2],
                   sorted[1 + (3 * n - 1) // 4], sorted[n]]::DOUBLE[]) AS value
    FROM summary
)
SELECT statistic,
       max(value) FILTER (name = 'customer_id') AS customer_id,
       max(value) FILTER (name = 'num_events') AS num_events,
       max(value) FILTER (name = 'fraud_count') AS fraud_count
FROM cells
GROUP BY statistic

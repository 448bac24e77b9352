WITH summary AS (
    SELECT count(x) AS n, count(*) - count(x) AS n_null, avg(x) AS mean, stddev_samp(x) AS std,
           list(x ORDER BY x) FILTER (x IS NOT NULL) AS sorted
    FROM (SELECT operaton_amt AS x FROM txn_train)
)
SELECT unnest(['count', 'null_count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
       unnest([n, n_null, mean, std, sorted[1], sorted[1 + (n + 1) // 4], sorted[1 + n // 2],
               sorted[1 + (3 * n - 1) // 4], sorted[n]]::DOUBLE[]) AS value
FROM summary

WITH counts AS (
    SELECT column_name, value,
           count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM (${category_values})
    WHERE split IN ('train', 'test')
    GROUP BY column_name, value
)
SELECT column_name,
       sum(abs(n_train / (SELECT count(*) FROM txn_train)
               - n_test / (SELECT count(*) FROM txn_test))) / 2 AS distance,
       count(*) AS n_values,
       count(*) FILTER (n_train = 0) AS n_new,
       count(*) FILTER (n_test = 0) AS n_gone
FROM counts
GROUP BY column_name

WITH shares AS (
    SELECT feature,
           count(*) FILTER (split = 'train') OVER so_far
           / nullif(count(*) FILTER (split = 'train') OVER whole, 0) AS of_train,
           count(*) FILTER (split = 'test') OVER so_far
           / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS of_test
    FROM (${feature_values})
    WINDOW whole AS (PARTITION BY feature), so_far AS (whole ORDER BY value NULLS FIRST)
)
SELECT feature, max(abs(of_train - of_test)) AS distance FROM shares GROUP BY feature

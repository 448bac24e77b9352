WITH keys AS (
    SELECT *, bool_or(split <> 'test') OVER (PARTITION BY model, key1, key2) AS is_known
    FROM (${frequency_keys})
)
SELECT model,
       count(*) FILTER (has_null) AS n_null_key,
       count(*) FILTER (NOT has_null AND is_known) AS n_matched,
       count(*) FILTER (NOT has_null AND NOT is_known) AS n_unseen
FROM keys
WHERE split = 'test'
GROUP BY model

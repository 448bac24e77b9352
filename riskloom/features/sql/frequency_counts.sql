-- The history's row counts per table and key.
SELECT model, key1, key2, count(*) AS freq
FROM (${frequency_keys})
WHERE split <> 'test'
GROUP BY ALL

WITH counts AS (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM (${labelled_train_log}))
SELECT column_name, n_null, n_null / nullif((SELECT count(*) FROM txn_train), 0) AS null_share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_null)

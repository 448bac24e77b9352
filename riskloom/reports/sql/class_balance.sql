SELECT target, count(*) AS len, count(*) / (SELECT count(*) FROM txn_train) AS ratio
FROM (${labelled_train_log})
GROUP BY target

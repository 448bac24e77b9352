SELECT event_type_nm, count(*) AS len, avg(target) AS fraud_rate
FROM (${labelled_train_log})
GROUP BY event_type_nm

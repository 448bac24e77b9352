SELECT customer_id, count(*) AS num_events, count(*) FILTER (target = 1) AS fraud_count
FROM (${labelled_train_log})
GROUP BY customer_id

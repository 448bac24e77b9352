SELECT customer_id, session_id, min(event_dttm) AS start_time, max(event_dttm) AS end_time,
       count(*) AS num_events, sum(amount) AS sum_amt, count(*) FILTER (target = 1) AS fraud_count,
       count(*) OVER (PARTITION BY session_id) AS n_customers
FROM (${train_events})
WHERE session_id IS NOT NULL
GROUP BY customer_id, session_id

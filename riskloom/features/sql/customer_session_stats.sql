WITH sized AS (
    SELECT file_no, customer_id, count(*) OVER session AS size, sum(amount) OVER session AS turnover
    FROM (${train_events})
    WINDOW session AS (PARTITION BY file_no, session_id)
)
SELECT file_no, customer_id,
       avg(size) AS cust_avg_num_events_per_session, max(size) AS cust_max_num_events_per_session,
       avg(turnover) AS cust_avg_sum_amt_per_session, max(turnover) AS cust_max_sum_amt_per_session
FROM sized
GROUP BY file_no, customer_id

SELECT file_no, customer_id, min(event_dttm) AS start_time, max(event_dttm) AS end_time,
       count(*) AS num_events, sum(amount) AS sum_amt, count(*) FILTER (target = 1) AS fraud_count
FROM (
    SELECT *, count(*) FILTER (gap >= 60)
                  OVER (PARTITION BY file_no, customer_id ORDER BY place) AS series_no
    FROM (${train_events})
)
GROUP BY file_no, customer_id, series_no
HAVING count(*) > 1

SELECT file_no, customer_id, avg(time_diff) AS mean_time_diff,
       median(time_diff) AS median_time_diff, max(time_diff) AS max_time_diff
FROM (${train_events})
GROUP BY file_no, customer_id

SELECT file_no,
       row_number() OVER (PARTITION BY file_no ORDER BY customer_id, event_dttm, event_id) AS row_no,
       customer_id, event_id, event_dttm
FROM (${train_events})

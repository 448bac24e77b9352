SELECT file_no, customer_id, event_id, session_id,
       sum((time_diff < 60)::INT) OVER (PARTITION BY file_no, session_id)
       / sum((time_diff < 60)::INT) OVER (PARTITION BY file_no, customer_id ORDER BY place
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       AS fast_ops_ratio
FROM (${train_events})

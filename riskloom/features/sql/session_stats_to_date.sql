SELECT file_no, customer_id, event_id, session_id,
       count(*) OVER so_far AS session_num_events,
       sum(amount) OVER so_far AS session_sum_amt,
       max(amount) OVER so_far AS session_max_amt,
       seconds - min(seconds) OVER so_far AS session_duration,
       count(DISTINCT [event_type_nm]) OVER so_far AS session_unique_event_types
FROM (${train_events})
WINDOW so_far AS (PARTITION BY file_no, session_id ORDER BY seconds)

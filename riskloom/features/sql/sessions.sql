-- The sessions of all logs. Wrapping a value in a list makes null count as distinct.
SELECT split, file_no, session_id,
       count(*) AS session_num_events,
       sum(amount) AS session_sum_amt,
       avg(amount) AS session_mean_amt,
       median(amount) AS session_median_amt,
       max(amount) AS session_max_amt,
       max(seconds) - min(seconds) AS session_duration,
       avg(time_diff) AS session_avg_time_diff,
       count(DISTINCT [event_type_nm]) AS session_unique_event_types,
       count(DISTINCT [channel_indicator_type]) AS session_unique_channel_types,
       count(DISTINCT [operating_system_type]) AS session_unique_os_types
FROM (${events})
GROUP BY split, file_no, session_id

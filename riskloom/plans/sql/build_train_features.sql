SELECT customer_id, event_id, event_dttm, session_id, operaton_amt, file_no, target, hour,
       time_diff, mean_time_diff, median_time_diff, max_time_diff, td_lt_10s, td_lt_1m, td_lt_5m,
       td_lt_30m, fast_ops_ratio, cnt_1d, sum_1d, mean_1d, cnt_7d, sum_7d, mean_7d, num_events,
       mean_amt, std_amt, max_amt, amt_zscore, compromised_flag, session_num_events,
       session_sum_amt, session_mean_amt, session_median_amt, session_max_amt, session_duration,
       session_avg_time_diff, session_unique_event_types, session_unique_channel_types,
       session_unique_os_types, cust_avg_num_events_per_session, cust_max_num_events_per_session,
       cust_avg_sum_amt_per_session, cust_max_sum_amt_per_session, mcc_freq, event_type_hour_freq,
       mcc_code_is_rare, event_type_nm_hour_is_rare
FROM (${all_features})
WHERE split = 'train'

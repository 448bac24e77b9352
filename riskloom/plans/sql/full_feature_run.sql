SELECT split, customer_id, event_id, event_dttm, session_id, operaton_amt, compromised, file_no,
       target, hour, weekday, time_diff, median_time_diff, td_lt_1m, fast_ops_ratio, cnt_1d,
       sum_7d, log_amt, num_events, std_amt, amt_zscore, device_missing, compromised_flag,
       session_num_events, session_median_amt, session_duration, cust_avg_sum_amt_per_session,
       pos_freq, accept_lang_freq, browser_lang_freq, timezone_freq, os_freq, mcc_timezone_freq,
       os_channel_freq, mcc_currency_freq, pos_cd_is_rare, accept_language_is_rare,
       browser_language_is_rare, timezone_is_rare, operating_system_type_is_rare,
       mcc_code_timezone_is_rare, operating_system_type_channel_indicator_type_is_rare,
       mcc_code_currency_iso_cd_is_rare, mcc_code_te, event_type_nm_te, channel_indicator_type_te,
       pos_cd_te
FROM (${matrices})

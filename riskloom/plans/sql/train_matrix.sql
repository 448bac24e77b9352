SELECT customer_id, event_id, event_dttm, file_no, target, hour, weekday, time_diff,
       median_time_diff, td_lt_10s, td_lt_1m, td_lt_5m, td_lt_30m, fast_ops_ratio, cnt_1d, sum_7d,
       log_amt, num_events, amt_zscore, device_missing, browser_missing, timezone_missing,
       voip_flag, rdp_flag, compromised_flag, session_num_events, cust_avg_sum_amt_per_session,
       mcc_freq, event_desc_freq, event_type_freq, channel_freq, subchannel_freq, currency_freq,
       event_type_hour_freq, mcc_channel_freq, mcc_code_is_rare, event_desc_is_rare,
       event_type_nm_is_rare, channel_indicator_type_is_rare, channel_indicator_sub_type_is_rare,
       currency_iso_cd_is_rare, event_type_nm_hour_is_rare,
       mcc_code_channel_indicator_type_is_rare, mcc_code_te, event_type_nm_te,
       channel_indicator_type_te, pos_cd_te
FROM (${matrices})
WHERE split = 'train'

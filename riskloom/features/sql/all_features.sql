-- The train and test events with their input columns, target and all 79 features.
WITH windows AS (
    SELECT *,
           avg(time_diff) OVER file AS mean_time_diff,
           median(time_diff) OVER file AS median_time_diff,
           max(time_diff) OVER file AS max_time_diff,
           sum((time_diff < 60)::INT) OVER (PARTITION BY split, file_no, session_id)
           / sum((time_diff < 60)::INT)
                 OVER (customer ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS fast_ops_ratio,
           count(*) OVER customer AS num_events,
           avg(amount) OVER customer AS mean_amt,
           stddev_samp(amount) OVER customer AS std_amt,
           max(amount) OVER customer AS max_amt
    FROM (${lagged_windows})
    WHERE split IN ('train', 'test')
    WINDOW file AS (PARTITION BY split, file_no),
           customer AS (PARTITION BY split, file_no, customer_id)
)
SELECT e.split, e.customer_id, e.event_id, e.event_dttm, e.session_id, amount AS operaton_amt,
       e.event_type_nm, e.event_desc, e.channel_indicator_type, e.channel_indicator_sub_type,
       e.currency_iso_cd, e.mcc_code, e.pos_cd, e.accept_language, e.browser_language, e.timezone,
       e.operating_system_type, e.device_system_version, e.developer_tools,
       e.phone_voip_call_state, e.web_rdp_connection, e.compromised, e.file_no,
       if(e.split = 'train', target, NULL) AS target,
       hour, weekday, time_diff, mean_time_diff, median_time_diff, max_time_diff,
       (time_diff < 10)::TINYINT AS td_lt_10s, (time_diff < 60)::TINYINT AS td_lt_1m,
       (time_diff < 300)::TINYINT AS td_lt_5m, (time_diff < 1800)::TINYINT AS td_lt_30m,
       fast_ops_ratio, cnt_1d, sum_1d, mean_1d, cnt_7d, sum_7d, mean_7d, log_amt,
       num_events, mean_amt, std_amt, max_amt, amount - mean_amt / (std_amt + 1e-6) AS amt_zscore,
       device_missing, browser_missing, timezone_missing, voip_flag, rdp_flag, compromised_flag,
       sessions.* EXCLUDE (split, file_no, session_id),
       avg(session_num_events) OVER own AS cust_avg_num_events_per_session,
       max(session_num_events) OVER own AS cust_max_num_events_per_session,
       avg(session_sum_amt) OVER own AS cust_avg_sum_amt_per_session,
       max(session_sum_amt) OVER own AS cust_max_sum_amt_per_session,
       frequencies.* EXCLUDE (split, customer_id, event_id),
       encodings.* EXCLUDE (split, customer_id, event_id)
FROM windows AS e
JOIN (SELECT DISTINCT * FROM (${row_features})) USING (split, customer_id, event_id)
JOIN (${frequency_features}) AS frequencies USING (split, customer_id, event_id)
JOIN (SELECT DISTINCT * FROM (${target_encode})) AS encodings USING (split, customer_id, event_id)
LEFT JOIN (${verdicts}) USING (customer_id, event_id)
JOIN (${sessions}) AS sessions
    ON e.split = sessions.split AND e.file_no = sessions.file_no
    AND e.session_id IS NOT DISTINCT FROM sessions.session_id
WINDOW own AS (PARTITION BY e.split, e.file_no, e.customer_id)

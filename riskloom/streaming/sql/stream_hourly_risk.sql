SELECT date_trunc('hour', event_dttm) AS window_start, channel_indicator_type,
       count(*) AS num_events, sum(amount) AS sum_amt,
       count(*) FILTER (phone_voip_call_state = 1) AS n_voip,
       count(*) FILTER (web_rdp_connection = 1) AS n_rdp,
       count(*) FILTER (device_system_version IS NULL) AS n_device_missing
FROM (${train_events})
GROUP BY 1, 2

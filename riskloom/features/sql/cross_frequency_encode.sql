SELECT split, customer_id, event_id, event_type_hour_freq, mcc_channel_freq, mcc_timezone_freq,
       os_channel_freq, mcc_currency_freq
FROM (${raw_logs}) JOIN (${frequency_features}) USING (split, customer_id, event_id)

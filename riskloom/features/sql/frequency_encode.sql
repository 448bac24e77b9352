SELECT split, customer_id, event_id, mcc_freq, event_desc_freq, event_type_freq, channel_freq,
       subchannel_freq, currency_freq, pos_freq, accept_lang_freq, browser_lang_freq,
       timezone_freq, os_freq
FROM (${raw_logs}) JOIN (${frequency_features}) USING (split, customer_id, event_id)

SELECT split, customer_id, event_id, mcc_code_is_rare, event_desc_is_rare, event_type_nm_is_rare,
       channel_indicator_type_is_rare, channel_indicator_sub_type_is_rare, currency_iso_cd_is_rare,
       pos_cd_is_rare, accept_language_is_rare, browser_language_is_rare, timezone_is_rare,
       operating_system_type_is_rare
FROM (${raw_logs}) JOIN (${frequency_features}) USING (split, customer_id, event_id)

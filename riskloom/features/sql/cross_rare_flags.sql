SELECT split, customer_id, event_id, event_type_nm_hour_is_rare,
       mcc_code_channel_indicator_type_is_rare, mcc_code_timezone_is_rare,
       operating_system_type_channel_indicator_type_is_rare, mcc_code_currency_iso_cd_is_rare
FROM (${raw_logs}) JOIN (${frequency_features}) USING (split, customer_id, event_id)

SELECT split, file_no,
       row_number() OVER (PARTITION BY split, file_no ORDER BY event_id, customer_id) AS row_no,
       customer_id, event_id, event_dttm, mcc_code, event_desc, event_type_nm,
       channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd,
       accept_language, browser_language, timezone, operating_system_type
FROM (${raw_logs})
WHERE split <> 'test'
QUALIFY row_no <= 1000000

-- Every row of the four logs once per category, with that category's value as text.
SELECT split, customer_id, column_name, value
FROM (SELECT split, customer_id, COLUMNS(* EXCLUDE (split, customer_id))::VARCHAR FROM (${raw_logs}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type,
    currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type))

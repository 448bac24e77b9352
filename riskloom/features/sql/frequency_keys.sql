-- Every row of the four logs once per frequency table, with that table's key as text.
SELECT split, customer_id, event_id, key[1] AS model, key[2] AS key1, key[3] AS key2,
       list_count(key) < len(key) AS has_null
FROM (
    SELECT split, customer_id, event_id, unnest([
        ['mcc_freq', mcc_code],
        ['event_desc_freq', event_desc::VARCHAR],
        ['event_type_freq', event_type_nm],
        ['channel_freq', channel_indicator_type::VARCHAR],
        ['subchannel_freq', channel_indicator_sub_type::VARCHAR],
        ['currency_freq', currency_iso_cd::VARCHAR],
        ['pos_freq', pos_cd::VARCHAR],
        ['accept_lang_freq', accept_language],
        ['browser_lang_freq', browser_language],
        ['timezone_freq', timezone::VARCHAR],
        ['os_freq', operating_system_type::VARCHAR],
        ['event_type_hour_freq', event_type_nm, hour::VARCHAR],
        ['mcc_channel_freq', mcc_code, channel_indicator_type::VARCHAR],
        ['mcc_timezone_freq', mcc_code, timezone::VARCHAR],
        ['os_channel_freq', operating_system_type::VARCHAR, channel_indicator_type::VARCHAR],
        ['mcc_currency_freq', mcc_code, currency_iso_cd::VARCHAR]
    ]) AS key
    FROM (${row_features})
)

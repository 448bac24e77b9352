-- Every row of both final tables once per feature, with that feature's value.
WITH numbers AS (
    SELECT split, target, COLUMNS(* EXCLUDE (
        customer_id, event_id, event_dttm, session_id, operaton_amt, event_type_nm, event_desc,
        channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, mcc_code, pos_cd,
        accept_language, browser_language, timezone, operating_system_type, device_system_version,
        developer_tools, phone_voip_call_state, web_rdp_connection, compromised, file_no,
        split, target))::DOUBLE
    FROM (${matrices})
)
SELECT *
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, target))))

-- All prepared rows with the features that need no other row.
SELECT *,
       hour(event_dttm)::INT AS hour,
       isodow(event_dttm)::INT AS weekday,
       CASE WHEN operaton_amt > -1 THEN ln(1 + operaton_amt) END AS log_amt,
       (device_system_version IS NULL)::TINYINT AS device_missing,
       (browser_language IS NULL)::TINYINT AS browser_missing,
       (timezone IS NULL)::TINYINT AS timezone_missing,
       (phone_voip_call_state = 1)::TINYINT AS voip_flag,
       (web_rdp_connection = 1)::TINYINT AS rdp_flag,
       (compromised = 1)::TINYINT AS compromised_flag
FROM (${prepared_logs})

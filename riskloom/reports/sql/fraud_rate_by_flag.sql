SELECT flag, value, avg(target) AS fraud_rate, count(*) AS count
FROM (
    SELECT target,
           unnest(['web_rdp_connection', 'compromised', 'developer_tools',
                   'phone_voip_call_state']) AS flag,
           unnest([web_rdp_connection::VARCHAR, compromised, developer_tools,
                   phone_voip_call_state::VARCHAR]) AS value
    FROM (${labelled_train_log})
    WHERE target IS NOT NULL
)
GROUP BY flag, value

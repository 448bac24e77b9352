SELECT flag, count(*) FILTER (holds) AS n_flagged, count(*) FILTER (holds AND target = 1) AS n_fraud,
       n_fraud / nullif(n_flagged, 0) AS fraud_rate,
       n_fraud / nullif(sum(target), 0) AS recall,
       fraud_rate / nullif(avg(target), 0) AS lift
FROM (
    SELECT target,
           unnest(['td_lt_10s', 'td_lt_1m', 'td_lt_5m', 'td_lt_30m',
                   'device_missing', 'browser_missing', 'timezone_missing']) AS flag,
           unnest([time_diff < 10, time_diff < 60, time_diff < 300, time_diff < 1800,
                   device_system_version IS NULL, browser_language IS NULL, timezone IS NULL])
               AS holds
    FROM (${train_events})
    WHERE target IS NOT NULL
)
GROUP BY flag

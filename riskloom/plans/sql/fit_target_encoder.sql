WITH labelled AS (
    SELECT target, avg(target) OVER () AS prior,
           unnest(['mcc_code', 'event_type_nm', 'channel_indicator_type', 'pos_cd']) AS feature,
           unnest([mcc_code, event_type_nm, channel_indicator_type::VARCHAR, pos_cd::VARCHAR])
               AS value
    FROM (${train_events})
    WHERE target IS NOT NULL
)
SELECT feature, value, count(*) AS n_labelled, avg(target) AS target_mean, prior,
       (sum(target) + 50 * prior) / (count(*) + 50) AS target_smoothed
FROM labelled
GROUP BY feature, value, prior

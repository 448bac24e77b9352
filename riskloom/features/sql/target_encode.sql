WITH labelled AS (SELECT * FROM (${train_events}) WHERE target IS NOT NULL),
prior AS (SELECT avg(target) FROM labelled)
SELECT split, customer_id, event_id,
       coalesce(by_mcc, (FROM prior)) AS mcc_code_te,
       coalesce(by_type, (FROM prior)) AS event_type_nm_te,
       coalesce(by_channel, (FROM prior)) AS channel_indicator_type_te,
       coalesce(by_pos, (FROM prior)) AS pos_cd_te
FROM (${raw_logs})
LEFT JOIN (SELECT mcc_code, avg(target) AS by_mcc FROM labelled GROUP BY ALL)
    USING (mcc_code)
LEFT JOIN (SELECT event_type_nm, avg(target) AS by_type FROM labelled GROUP BY ALL)
    USING (event_type_nm)
LEFT JOIN (SELECT channel_indicator_type, avg(target) AS by_channel FROM labelled GROUP BY ALL)
    USING (channel_indicator_type)
LEFT JOIN (SELECT pos_cd, avg(target) AS by_pos FROM labelled GROUP BY ALL)
    USING (pos_cd)
WHERE split IN ('train', 'test')

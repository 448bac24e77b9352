-- All rows with typed columns. A time is valid if writing it out again gives the same text.
SELECT * REPLACE (
    CASE WHEN strftime(try_strptime(event_dttm, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = event_dttm
          AND event_dttm BETWEEN '0001' AND '9999-13'
         THEN try_strptime(event_dttm, '%Y-%m-%d %H:%M:%S') END AS event_dttm,
    CASE WHEN regexp_full_match(compromised, '[+-]?[0-9]+')
         THEN TRY_CAST(compromised AS TINYINT) END AS compromised)
FROM (${raw_logs})

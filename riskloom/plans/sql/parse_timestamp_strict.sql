WITH given AS (SELECT split, file_no, count(event_dttm) AS n_given FROM (${raw_logs}) GROUP BY ALL)
SELECT split, file_no, count(*) AS n_rows, n_given - count(event_dttm) AS n_bad,
       n_bad = 0 AS accepted, if(accepted, n_rows, 0) AS n_loaded,
       if(accepted, min(event_dttm), NULL) AS first_time,
       if(accepted, max(event_dttm), NULL) AS last_time
FROM (${prepared_logs}) JOIN given USING (split, file_no)
GROUP BY split, file_no, n_given

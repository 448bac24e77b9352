WITH junk AS (
    SELECT split, file_no, count(compromised) AS n_given FROM (${raw_logs}) GROUP BY ALL
),
tied AS (
    SELECT *, count(DISTINCT event_id)
                  OVER (PARTITION BY split, file_no, customer_id, event_dttm) AS n_in_second
    FROM (${prepared_logs})
)
SELECT split, file_no, count(*) AS n_rows,
       count(*) - count(DISTINCT (customer_id, event_id)) AS n_repeated,
       count(*) - count(event_dttm) AS n_bad_times,
       n_given - count(compromised) AS n_bad_compromised,
       count(event_dttm) FILTER (n_in_second > 1) AS n_tied,
       min(event_dttm) AS first_time, max(event_dttm) AS last_time
FROM tied JOIN junk USING (split, file_no)
GROUP BY split, file_no, n_given

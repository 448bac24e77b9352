SELECT file_no, customer_id, event_id,
       count(*) OVER one_day AS cnt_1d,
       coalesce(sum(amount) OVER one_day, 0) AS sum_1d,
       avg(operaton_amt) OVER one_day AS mean_1d,
       count(*) OVER one_week AS cnt_7d,
       coalesce(sum(amount) OVER one_week, 0) AS sum_7d,
       avg(operaton_amt) OVER one_week AS mean_7d
FROM (${train_events})
WINDOW history AS (PARTITION BY file_no, customer_id ORDER BY seconds),
       one_day AS (history RANGE BETWEEN 86399 PRECEDING AND 1 PRECEDING),
       one_week AS (history RANGE BETWEEN 604799 PRECEDING AND 1 PRECEDING)

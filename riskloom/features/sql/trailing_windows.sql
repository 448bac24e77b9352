-- The events of all logs with the day and week that end at their own time.
SELECT *,
       count(*) OVER one_day AS cnt_1d,
       sum(amount) OVER one_day AS sum_1d,
       avg(operaton_amt) OVER one_day AS mean_1d,
       count(*) OVER one_week AS cnt_7d,
       sum(amount) OVER one_week AS sum_7d,
       avg(operaton_amt) OVER one_week AS mean_7d
FROM (${events})
WINDOW history AS (PARTITION BY split, file_no, customer_id ORDER BY seconds),
       one_day AS (history RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW),
       one_week AS (history RANGE BETWEEN 604799 PRECEDING AND CURRENT ROW)

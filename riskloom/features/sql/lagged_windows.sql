-- The events of all logs with the trailing windows of the event before.
SELECT * REPLACE (
    lag(cnt_1d) OVER history AS cnt_1d,
    lag(sum_1d) OVER history AS sum_1d,
    lag(mean_1d) OVER history AS mean_1d,
    lag(cnt_7d) OVER history AS cnt_7d,
    lag(sum_7d) OVER history AS sum_7d,
    lag(mean_7d) OVER history AS mean_7d)
FROM (${trailing_windows})
WINDOW history AS (PARTITION BY split, file_no, customer_id ORDER BY place)

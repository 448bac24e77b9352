SELECT DISTINCT customer_id, event_id,
       coalesce(seconds - max(seconds) OVER past, 0) AS time_diff,
       count(*) OVER past_day AS cnt_1d,
       coalesce(sum(amount) OVER past_day, 0) AS sum_1d
FROM (${events})
WHERE split = 'test'
WINDOW history AS (PARTITION BY customer_id ORDER BY seconds),
       past AS (history RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       past_day AS (history RANGE BETWEEN 86399 PRECEDING AND 1 PRECEDING)

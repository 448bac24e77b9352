SELECT customer_id, event_id,
       count(*) OVER past AS num_events,
       seconds - max(seconds) OVER past AS time_diff,
       avg(amount) OVER past AS mean_amt,
       count(*) OVER past_week AS cnt_7d,
       coalesce(sum(amount) OVER past_week, 0) AS sum_7d,
       CASE WHEN mcc_code IS NOT NULL THEN count(*) OVER same_mcc END AS customer_mcc_freq,
       CASE WHEN timezone IS NOT NULL THEN count(*) OVER same_zone END AS customer_timezone_freq
FROM (${events})
WINDOW past AS (PARTITION BY customer_id ORDER BY seconds
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       past_week AS (PARTITION BY customer_id ORDER BY seconds
                     RANGE BETWEEN 604799 PRECEDING AND 1 PRECEDING),
       same_mcc AS (PARTITION BY customer_id, mcc_code ORDER BY seconds
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       same_zone AS (PARTITION BY customer_id, timezone ORDER BY seconds
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY split = 'test'

WITH days AS (
    SELECT event_dttm::DATE AS day, count(*) AS len, count(target) AS n_labelled,
           count(*) FILTER (target = 1) AS fraud_count,
           coalesce(sum(operaton_amt) FILTER (target = 1), 0) AS fraud_amt,
           avg(target) AS fraud_rate
    FROM (${train_events})
    GROUP BY 1
)
SELECT *, sum(fraud_count) OVER one_week / nullif(sum(n_labelled) OVER one_week, 0) AS fraud_rate_7d
FROM days
WINDOW one_week AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)

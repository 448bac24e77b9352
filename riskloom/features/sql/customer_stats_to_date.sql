SELECT file_no, customer_id, event_id,
       count(*) OVER past AS num_events,
       avg(amount) OVER past AS mean_amt,
       stddev_samp(amount) OVER past AS std_amt,
       max(amount) OVER past AS max_amt,
       (amount - mean_amt) / (std_amt + 1e-6) AS amt_standardized
FROM (${train_events})
WINDOW past AS (PARTITION BY file_no, customer_id ORDER BY seconds
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

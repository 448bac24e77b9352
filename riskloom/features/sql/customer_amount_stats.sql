SELECT file_no, customer_id, count(*) AS num_events, avg(amount) AS mean_amt,
       stddev_samp(amount) AS std_amt, max(amount) AS max_amt
FROM (${train_events})
GROUP BY file_no, customer_id

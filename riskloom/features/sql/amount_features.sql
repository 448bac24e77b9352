SELECT file_no, customer_id, event_id, amount AS operaton_amt,
       CASE WHEN events.operaton_amt > -1 THEN ln(1 + amount) END AS log_amt,
       amount - mean_amt / (std_amt + 1e-6) AS amt_zscore,
       (amount - mean_amt) / (std_amt + 1e-6) AS amt_standardized
FROM (${train_events}) AS events
JOIN (${customer_amount_stats}) USING (file_no, customer_id)

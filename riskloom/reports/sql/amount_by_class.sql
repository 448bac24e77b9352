SELECT target, avg(operaton_amt) AS mean_amt, median(operaton_amt) AS median_amt
FROM (${labelled_train_log})
GROUP BY target

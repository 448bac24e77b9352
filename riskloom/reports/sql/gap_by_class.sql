SELECT target, avg(gap) AS mean_time_diff, median(gap) AS median_time_diff
FROM (${train_events})
GROUP BY target

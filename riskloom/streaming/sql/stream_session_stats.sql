SELECT * EXCLUDE (session_mean_amt, session_median_amt, session_avg_time_diff)
FROM (${session_features})

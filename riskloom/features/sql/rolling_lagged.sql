SELECT file_no, customer_id, event_id, cnt_1d, sum_1d, mean_1d, cnt_7d, sum_7d, mean_7d
FROM (${lagged_windows})
WHERE split = 'train'

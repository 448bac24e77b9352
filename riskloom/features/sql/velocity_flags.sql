SELECT file_no, customer_id, event_id, time_diff,
       (time_diff < 10)::TINYINT AS td_lt_10s, (time_diff < 60)::TINYINT AS td_lt_1m,
       (time_diff < 300)::TINYINT AS td_lt_5m, (time_diff < 1800)::TINYINT AS td_lt_30m
FROM (${train_events})

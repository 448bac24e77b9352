SELECT 'gap_by_class' AS report, target::VARCHAR AS key1, NULL::VARCHAR AS key2,
       metric, number::DOUBLE AS value
FROM (${gap_by_class})
UNPIVOT INCLUDE NULLS (number FOR metric IN (mean_time_diff, median_time_diff))
UNION ALL
SELECT 'describe_customers', statistic::VARCHAR, NULL::VARCHAR, metric, number
FROM (${describe_customers})
UNPIVOT INCLUDE NULLS (number FOR metric IN (customer_id, num_events, fraud_count))
UNION ALL
SELECT 'describe_amount', statistic::VARCHAR, NULL::VARCHAR, metric, number
FROM (${describe_amount})
UNPIVOT INCLUDE NULLS (number FOR metric IN (value))
UNION ALL
SELECT 'amount_by_class', target::VARCHAR, NULL::VARCHAR, metric, number
FROM (${amount_by_class})
UNPIVOT INCLUDE NULLS (number FOR metric IN (mean_amt, median_amt))
UNION ALL
SELECT 'table_profile', column_name::VARCHAR, NULL::VARCHAR, metric, number
FROM (${table_profile})
UNPIVOT INCLUDE NULLS (number FOR metric IN (ordinal, n_rows, n_cols))
UNION ALL
SELECT 'null_counts', column_name::VARCHAR, NULL::VARCHAR, metric, number
FROM (${null_counts})
UNPIVOT INCLUDE NULLS (number FOR metric IN (n_null, null_share))
UNION ALL
SELECT 'class_balance', target::VARCHAR, NULL::VARCHAR, metric, number
FROM (${class_balance})
UNPIVOT INCLUDE NULLS (number FOR metric IN (len, ratio))
UNION ALL
SELECT 'fraud_rate_by_mcc', mcc_code::VARCHAR, NULL::VARCHAR, metric, number
FROM (${fraud_rate_by_mcc})
UNPIVOT INCLUDE NULLS (number FOR metric IN (len, fraud_rate))
UNION ALL
SELECT 'fraud_rate_by_event_type', event_type_nm::VARCHAR, NULL::VARCHAR, metric, number
FROM (${fraud_rate_by_event_type})
UNPIVOT INCLUDE NULLS (number FOR metric IN (len, fraud_rate))
UNION ALL
SELECT 'fraud_rate_by_hour', hour::VARCHAR, NULL::VARCHAR, metric, number
FROM (${fraud_rate_by_hour})
UNPIVOT INCLUDE NULLS (number FOR metric IN (len, fraud_rate))
UNION ALL
SELECT 'fraud_rate_by_weekday', weekday::VARCHAR, NULL::VARCHAR, metric, number
FROM (${fraud_rate_by_weekday})
UNPIVOT INCLUDE NULLS (number FOR metric IN (len, fraud_rate))
UNION ALL
SELECT 'fraud_rate_by_flag', flag::VARCHAR, value::VARCHAR, metric, number
FROM (${fraud_rate_by_flag})
UNPIVOT INCLUDE NULLS (number FOR metric IN (fraud_rate, count))

SELECT file_no, customer_id, event_id,
       hour(event_dttm)::INT AS hour, isodow(event_dttm)::INT AS weekday
FROM (${prepared_logs})
WHERE split = 'train'

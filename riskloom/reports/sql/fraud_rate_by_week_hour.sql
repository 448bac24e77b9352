WITH events AS (${train_events})
SELECT isodow(event_dttm)::INT AS weekday, hour(event_dttm)::INT AS hour, count(*) AS len,
       count(target) AS n_labelled, avg(target) AS fraud_rate,
       avg(target) / nullif((SELECT avg(target) FROM events), 0) AS lift
FROM events
GROUP BY 1, 2

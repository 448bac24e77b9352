SELECT customer_id, event_dttm::DATE AS day, count(*) AS num_events, sum(amount) AS sum_amt,
       max(amount) AS max_amt, count(DISTINCT split)::INT AS n_loads
FROM (${events})
GROUP BY 1, 2

SELECT hour, avg(target) AS fraud_rate, count(*) AS len
FROM (${calendar_features}) LEFT JOIN (${verdicts}) USING (customer_id, event_id)
GROUP BY hour

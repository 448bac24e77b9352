-- The train events with their target.
SELECT * FROM (${events}) LEFT JOIN (${verdicts}) USING (customer_id, event_id)
WHERE split = 'train'

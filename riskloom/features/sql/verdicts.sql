-- The highest target filed for each operation.
SELECT customer_id, event_id, max(target) AS target FROM txn_labels GROUP BY ALL

WITH filed AS (
    SELECT customer_id, event_id, count(*) AS n_labels, max(target) AS target,
           count(DISTINCT target) > 1 AS conflicting
    FROM txn_labels
    GROUP BY customer_id, event_id
),
found AS (SELECT customer_id, event_id, count(*) AS n_found FROM txn_train GROUP BY ALL)
SELECT filed.*, coalesce(n_found, 0) AS n_events,
       CASE WHEN n_found > 0 THEN 'matched'
            WHEN filed.event_id IN (SELECT event_id FROM txn_train) THEN 'other_customer'
            ELSE 'no_event' END AS status
FROM filed LEFT JOIN found USING (customer_id, event_id)

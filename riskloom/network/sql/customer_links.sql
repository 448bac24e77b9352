-- Every ordered pair of customers who share a session id.
WITH members AS (SELECT DISTINCT session_id, customer_id FROM (${raw_logs}))
SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
FROM members AS one JOIN members AS other USING (session_id)
WHERE one.customer_id <> other.customer_id

WITH RECURSIVE links AS (${customer_links}),
reach(origin, customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM (${raw_logs})
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (customer_id)
)
SELECT origin AS customer_id, min(reach.customer_id) AS group_id, count(*) AS group_size
FROM reach
GROUP BY origin

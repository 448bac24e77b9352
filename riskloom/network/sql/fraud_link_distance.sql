WITH RECURSIVE links AS (${customer_links}),
found(customer_id, hops, source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM (${labelled_train_log}) WHERE target = 1
    UNION ALL
    SELECT neighbour, hops + 1, min(source_id)
    FROM found JOIN links USING (customer_id)
    WHERE neighbour NOT IN (SELECT customer_id FROM recurring.found)
    GROUP BY neighbour, hops
)
SELECT customer_id, hops, source_id
FROM (SELECT DISTINCT customer_id FROM (${raw_logs})) LEFT JOIN found USING (customer_id)

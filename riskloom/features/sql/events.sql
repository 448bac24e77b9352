-- The rows with a valid time, with their place and gap in the customer's history within a file.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY split, file_no, customer_id ORDER BY event_dttm, event_id) AS place
    FROM (${prepared_logs})
    WHERE event_dttm IS NOT NULL
)
SELECT *,
       epoch(event_dttm)::BIGINT AS seconds,
       coalesce(operaton_amt, 0) AS amount,
       date_diff('second', lag(event_dttm) OVER history, event_dttm) AS gap,
       coalesce(gap, 0) AS time_diff
FROM numbered
WINDOW history AS (PARTITION BY split, file_no, customer_id ORDER BY place)

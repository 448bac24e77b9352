WITH events AS (
    SELECT *, 50 * avg(target) OVER other_customers AS head_start, nullif(target, 0) AS fraud
    FROM (${train_events})
    WINDOW other_customers AS (
        ORDER BY customer_id RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT customer_id, event_id,
       (count(fraud) OVER mcc + head_start) / (count(target) OVER mcc + 50) AS mcc_code_te,
       (count(fraud) OVER kind + head_start) / (count(target) OVER kind + 50) AS event_type_nm_te,
       (count(fraud) OVER channel + head_start) / (count(target) OVER channel + 50)
           AS channel_indicator_type_te,
       (count(fraud) OVER pos + head_start) / (count(target) OVER pos + 50) AS pos_cd_te
FROM events
WINDOW mcc AS (PARTITION BY mcc_code ORDER BY customer_id
               RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
       kind AS (PARTITION BY event_type_nm ORDER BY customer_id
                RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
       channel AS (PARTITION BY channel_indicator_type ORDER BY customer_id
                   RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
       pos AS (PARTITION BY pos_cd ORDER BY customer_id
               RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)

WITH labelled AS (
    SELECT *, 50 * avg(target) OVER () AS head_start,
           row_number() OVER (ORDER BY customer_id, event_dttm, event_id) AS turn
    FROM (${train_events})
    WHERE target IS NOT NULL
)
SELECT customer_id, event_id, target,
       (sum(target) OVER mcc + head_start) / (count(*) OVER mcc + 50) AS mcc_code_te,
       (sum(target) OVER kind + head_start) / (count(*) OVER kind + 50) AS event_type_nm_te,
       (sum(target) OVER channel + head_start) / (count(*) OVER channel + 50)
           AS channel_indicator_type_te,
       (sum(target) OVER pos + head_start) / (count(*) OVER pos + 50) AS pos_cd_te
FROM labelled
WINDOW mcc AS (PARTITION BY mcc_code ORDER BY turn
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       kind AS (PARTITION BY event_type_nm ORDER BY turn
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       channel AS (PARTITION BY channel_indicator_type ORDER BY turn
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       pos AS (PARTITION BY pos_cd ORDER BY turn
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

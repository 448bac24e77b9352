WITH labelled AS (
    SELECT target, if(event_dttm < '2024-05-01', 'fit', 'holdout') AS period,
           unnest(['mcc_code', 'event_type_nm', 'channel_indicator_type', 'pos_cd']) AS feature,
           unnest([mcc_code, event_type_nm, channel_indicator_type::VARCHAR, pos_cd::VARCHAR])
               AS value
    FROM (${train_events})
    WHERE target IS NOT NULL
),
scored AS (
    SELECT *, coalesce(
        avg(target) FILTER (period = 'fit' AND value IS NOT NULL) OVER (PARTITION BY feature, value),
        avg(target) FILTER (period = 'fit') OVER (PARTITION BY feature)) AS score
    FROM labelled
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored
    WINDOW by_score AS (PARTITION BY feature, period ORDER BY score)
)
SELECT feature, period, count(*) FILTER (target = 1) AS n_fraud,
       count(*) FILTER (target = 0) AS n_honest,
       (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - n_fraud * (n_fraud + 1) / 2)
       / nullif(n_fraud * n_honest, 0) AS auc
FROM ranked
GROUP BY feature, period

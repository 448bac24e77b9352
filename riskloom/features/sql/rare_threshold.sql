SELECT model, count(*) AS n_keys, threshold,
       count(*) FILTER (freq < threshold) AS n_rare_keys,
       coalesce(sum(freq) FILTER (freq < threshold), 0)::BIGINT AS n_rare_rows
FROM (${counts_with_threshold})
GROUP BY model, threshold

-- The counts, each beside the 5% quantile of its table's counts.
WITH counts AS (${frequency_counts}),
thresholds AS (
    SELECT model, list(freq ORDER BY freq)[1 + (count(*) + 9) // 20] AS threshold
    FROM counts
    GROUP BY model
)
SELECT * FROM counts JOIN thresholds USING (model)

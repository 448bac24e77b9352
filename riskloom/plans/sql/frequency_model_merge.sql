SELECT model, key1, key2, count(*) AS freq,
       arg_min(split, list_position(['pretrain', 'train', 'pretest'], split)) AS first_split
FROM (${frequency_keys})
WHERE split <> 'test'
GROUP BY model, key1, key2

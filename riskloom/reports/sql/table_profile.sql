SELECT (row_number() OVER ())::INT AS ordinal, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM txn_train) AS n_rows,
       (count(*) OVER ())::INT AS n_cols
FROM (DESCRIBE ${labelled_train_log})

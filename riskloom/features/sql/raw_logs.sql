-- All rows of the four logs.
SELECT 'pretrain' AS split, * FROM txn_pretrain
UNION ALL SELECT 'train', * FROM txn_train
UNION ALL SELECT 'pretest', * FROM txn_pretest
UNION ALL SELECT 'test', * FROM txn_test

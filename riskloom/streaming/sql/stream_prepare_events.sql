SELECT * EXCLUDE (split) FROM (${prepared_logs}) WHERE split = 'train'

SELECT * EXCLUDE (split) FROM (${sessions}) WHERE split = 'train'

-- The rows of both final tables, with all their columns.
SELECT * FROM (${all_features}) WHERE split = 'test' OR target IS NOT NULL

SELECT name AS column_name, count(DISTINCT dataset) AS dataset_count, count(*) AS row_count,
       count(*) - count(value) AS null_count,
       dataset_count - count(DISTINCT dataset) FILTER (value IS NOT NULL) AS dead_dataset_count,
       max(length(value))::INT AS max_length
FROM stored_cells
GROUP BY name

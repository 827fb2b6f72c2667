SELECT raw_name, count(DISTINCT path) AS path_count, count(*) AS upload_count,
       arg_max(file_id, queue_no) AS winner_file_id, arg_max(path, queue_no) AS winner_path
FROM uploads
GROUP BY ALL
HAVING path_count > 1

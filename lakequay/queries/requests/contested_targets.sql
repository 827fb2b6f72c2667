SELECT path_to_target_file,
       count(DISTINCT path_to_source_file) AS source_count,
       count(*) AS request_count,
       last(path_to_source_file ORDER BY requested_at, request_id) AS last_source,
       max(requested_at) AS last_requested_at
FROM conversions
WHERE path_to_source_file IS NOT NULL AND path_to_target_file <> ''
GROUP BY ALL
HAVING source_count > 1

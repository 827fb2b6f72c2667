SELECT path_to_file, count(*) AS request_count,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM validations
WHERE path_to_file IS NOT NULL AND path_to_file NOT IN (SELECT path FROM raws)
GROUP BY ALL

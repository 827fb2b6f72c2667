WITH contents AS (
    SELECT file_id, list(line ORDER BY line_no) AS content FROM file_lines GROUP BY ALL
),
pairs AS (
    SELECT uploads.file_id, coalesce(
               lag(uploads.file_id) OVER (PARTITION BY raw_name ORDER BY queue_no), raws.file_id
           ) AS previous_file_id
    FROM uploads LEFT JOIN raws ON raws.path = raw_path
)
SELECT pairs.*,
       CASE WHEN previous_file_id IS NULL THEN 'new'
            WHEN own.content IS NOT DISTINCT FROM replaced.content THEN 'unchanged'
            ELSE 'changed'
       END AS state
FROM pairs
LEFT JOIN contents AS own ON own.file_id = pairs.file_id
LEFT JOIN contents AS replaced ON replaced.file_id = previous_file_id

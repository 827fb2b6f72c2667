WITH versions AS (
    SELECT 'raw' AS zone, path, file_id, modified_at AS stored_at, 0 AS queue_no FROM raws
    WHERE NOT EXISTS (FROM uploads WHERE raw_path = raws.path AND uploads.file_id = raws.file_id)
    UNION ALL
    SELECT 'raw', raw_path, file_id, arrived_at, queue_no FROM uploads
    UNION ALL
    SELECT 'curated', '/lake/curated/' || path_suffix, NULL, modified_at, 0 FROM targets
    UNION ALL
    SELECT 'curated', '/lake/curated/' || dataset || '.parquet', file_id, arrived_at, queue_no
    FROM judged_uploads WHERE convertible
)
SELECT zone, path, row_number() OVER history AS version_no, file_id, stored_at,
       lead(stored_at) OVER history AS replaced_at
FROM versions
WINDOW history AS (PARTITION BY zone, path ORDER BY queue_no > 0, stored_at, queue_no)
QUALIFY replaced_at < (SELECT max(arrived_at) FROM inbox_entries) - INTERVAL 72 HOURS

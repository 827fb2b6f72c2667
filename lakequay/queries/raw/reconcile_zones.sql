WITH sources AS (SELECT dataset, max(modified_at) AS raw_modified_at FROM raws GROUP BY ALL),
written AS (
    SELECT left(path_suffix, length(path_suffix) - 8) AS dataset, modified_at AS target_modified_at
    FROM targets WHERE ends_with(path_suffix, '.parquet')
)
SELECT dataset,
       CASE WHEN target_modified_at IS NULL THEN 'unconverted'
            WHEN raw_modified_at IS NULL THEN 'orphan'
            WHEN target_modified_at < raw_modified_at THEN 'stale'
            ELSE 'current'
       END AS state,
       raw_modified_at, target_modified_at
FROM sources FULL JOIN written USING (dataset)

SELECT file_id, dataset, count(path_suffix) AS entry_count, count(path_suffix) > 0 AS overwrites
FROM uploads LEFT JOIN targets ON targets.stem = dataset
GROUP BY ALL

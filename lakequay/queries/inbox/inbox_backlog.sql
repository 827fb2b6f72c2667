WITH waiting AS (
    SELECT polled_at, path, max(byte_count) AS size, min(modified_at) AS modified_at
    FROM polls WHERE pending GROUP BY ALL
)
SELECT polled_at, count(path) AS pending_count, coalesce(sum(size), 0)::BIGINT AS byte_count,
       first(path ORDER BY modified_at NULLS LAST, path) AS oldest_path
FROM (SELECT DISTINCT polled_at FROM polls) LEFT JOIN waiting USING (polled_at)
GROUP BY ALL

SELECT path, modified_at, byte_count, min(polled_at) AS first_seen_at
FROM polls
WHERE pending AND modified_at IS NOT NULL AND byte_count IS NOT NULL
GROUP BY ALL

SELECT path, polled_at, byte_count,
       lead(byte_count) OVER looks - byte_count AS added_bytes,
       (epoch_us(lead(polled_at) OVER looks) - epoch_us(polled_at)) / 1e6 AS gap_seconds
FROM (
    SELECT path, polled_at, max(byte_count) AS byte_count
    FROM polls
    WHERE pending AND polls.byte_count IS NOT NULL
    GROUP BY ALL
)
WINDOW looks AS (PARTITION BY path ORDER BY polled_at)
QUALIFY added_bytes > 0 AND gap_seconds <= 300

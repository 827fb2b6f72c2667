WITH checks AS (
    SELECT path_to_file, requested_at AS checked_at, max(request_id) AS validation_request_id
    FROM validations GROUP BY ALL
)
SELECT request_id, validation_request_id,
       (epoch_us(requested_at) - epoch_us(checked_at)) / 1e6 AS gap_seconds
FROM conversions
ASOF LEFT JOIN checks ON path_to_source_file = path_to_file AND requested_at >= checked_at

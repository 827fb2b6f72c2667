SELECT request_id, path_to_file, lag(request_id) OVER calls AS previous_request_id,
       (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER calls)) / 1e6 AS gap_seconds
FROM validations
WHERE path_to_file IS NOT NULL
WINDOW calls AS (PARTITION BY path_to_file ORDER BY requested_at, request_id)
QUALIFY gap_seconds <= 60

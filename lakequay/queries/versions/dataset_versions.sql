SELECT file_id, dataset, row_number() OVER arrivals AS version_no,
       arrived_at AS valid_from, lead(arrived_at) OVER arrivals AS valid_to,
       row_count, row_count - lag(row_count) OVER arrivals AS row_change
FROM judged_uploads
WHERE convertible
WINDOW arrivals AS (PARTITION BY dataset ORDER BY arrived_at, queue_no)

WITH steps AS (
    SELECT *, row_number() OVER log AS step_no, count(*) FILTER (code = 'landed') OVER log AS run_no
    FROM records
    WHERE file_name IS NOT NULL AND seq > 1
    WINDOW log AS (PARTITION BY file_name ORDER BY sent_at, seq, topic, partition_no, record_offset)
)
SELECT file_name, run_no, arg_min(sent_at, step_no) AS landed_at,
       arg_max(code, step_no) AS last_code, arg_max(sent_at, step_no) AS last_sent_at,
       count(*) AS message_count
FROM steps
WHERE run_no > 0
GROUP BY ALL

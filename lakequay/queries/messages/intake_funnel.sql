SELECT landed_at::DATE AS landed_day,
       count(*) AS run_count,
       count(*) FILTER (last_code = 'landed') AS unchecked_count,
       count(*) FILTER (last_code IN ('not_found', 'empty', 'invalid')) AS rejected_count,
       count(*) FILTER (last_code = 'validated') AS unconverted_count,
       count(*) FILTER (last_code = 'conversion_failed') AS failed_count,
       count(*) FILTER (starts_with(last_code, 'converted')) AS converted_count
FROM (
    SELECT min(sent_at) AS landed_at, arg_max(code, place) AS last_code
    FROM (
        SELECT *, count_if(code = 'landed') OVER sequence AS run_no,
               row_number() OVER sequence AS place
        FROM records
        WHERE file_name IS NOT NULL AND seq > 1
        WINDOW sequence AS (
            PARTITION BY file_name ORDER BY sent_at, seq, topic, partition_no, record_offset
        )
    )
    WHERE run_no > 0
    GROUP BY file_name, run_no
)
GROUP BY ALL

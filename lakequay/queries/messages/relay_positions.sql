SELECT partition_no, count(*) AS record_count,
       max(record_offset) - min(record_offset) + 1 - count(*) AS missing_count,
       count(*) FILTER (due) AS undelivered_count,
       coalesce(min(record_offset) FILTER (due), max(record_offset) + 1) AS resume_offset
FROM (
    SELECT *, text IS NOT NULL AND http_status IS NULL AS due
    FROM records
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (attempted_at) FROM attempts WHERE http_status = 200)
        USING (topic, partition_no, record_offset)
    WHERE topic = 'user'
)
GROUP BY ALL

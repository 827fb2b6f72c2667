SELECT file_name, code, sent_at, count(*) OVER (PARTITION BY file_name) AS message_count
FROM records
WHERE file_name IS NOT NULL
QUALIFY message_count = row_number() OVER (
    PARTITION BY file_name ORDER BY sent_at, seq, topic, partition_no, record_offset
)

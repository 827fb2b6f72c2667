SELECT topic, partition_no, record_offset, sent_at, text, code, file_name
FROM records
WHERE topic IN ('user', 'admin')

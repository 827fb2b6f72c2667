SELECT partition_no, record_offset, 'chat-1' AS recipient, text
FROM records
WHERE topic = 'user' AND text IS NOT NULL

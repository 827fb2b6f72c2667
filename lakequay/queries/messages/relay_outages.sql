SELECT tried_before, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS message_count
FROM (
    SELECT *, count(tried) OVER (ORDER BY sent_at, partition_no, record_offset) AS tried_before
    FROM records
    LEFT JOIN (SELECT DISTINCT topic, partition_no, record_offset, true AS tried FROM attempts)
        USING (topic, partition_no, record_offset)
    WHERE topic = 'user' AND text IS NOT NULL
)
WHERE tried IS NULL
GROUP BY ALL

SELECT partition_no, record_offset, text,
       CASE WHEN count(attempted_at) = 0 THEN 'never_tried' ELSE 'failed' END AS reason,
       count(attempted_at) AS attempt_count, max(attempted_at) AS last_attempted_at
FROM records LEFT JOIN attempts USING (topic, partition_no, record_offset)
WHERE topic = 'user' AND text IS NOT NULL
GROUP BY partition_no, record_offset, text
HAVING count(*) FILTER (http_status = 200) = 0

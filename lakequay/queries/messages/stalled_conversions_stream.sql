SELECT passed.topic, passed.partition_no, passed.record_offset, passed.file_name,
       passed.sent_at AS validated_at, count(ended.code) > 0 AS failure_reported
FROM records AS passed
LEFT JOIN records AS ended
    ON ended.file_name = passed.file_name
   AND ended.seq = 4
   AND ended.sent_at BETWEEN passed.sent_at AND passed.sent_at + INTERVAL 15 MINUTE
WHERE passed.code = 'validated'
GROUP BY ALL
HAVING count(*) FILTER (ended.code <> 'conversion_failed') = 0

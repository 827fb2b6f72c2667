SELECT date_trunc('hour', sent_at) AS hour_start, topic, code, count(*) AS message_count
FROM records
GROUP BY ALL

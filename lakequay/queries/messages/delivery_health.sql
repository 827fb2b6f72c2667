WITH tracked AS (
    SELECT sent_at, count(attempted_at) AS tries, count(*) FILTER (http_status = 200) AS successes,
           epoch_us(min(attempted_at) FILTER (http_status = 200)) - epoch_us(sent_at) AS delay
    FROM records LEFT JOIN attempts USING (topic, partition_no, record_offset)
    WHERE topic = 'user'
    GROUP BY partition_no, record_offset, sent_at
)
SELECT sent_at::DATE AS sent_day, count(*) AS message_count,
       count(*) FILTER (tries > 0) AS tried_count,
       count(*) FILTER (successes > 0) AS delivered_count,
       count(*) FILTER (successes > 1) AS twice_count,
       sum(delay) / count(delay) / 1e6 AS mean_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM tracked
GROUP BY ALL

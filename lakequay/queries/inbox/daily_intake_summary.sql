SELECT arrived_at::DATE AS arrival_day, status, count(*) AS upload_count,
       count(DISTINCT dataset) AS dataset_count, count(*) FILTER (renamed) AS renamed_count,
       sum(row_count)::BIGINT AS row_count, sum(byte_count)::BIGINT AS byte_count
FROM judged_uploads
GROUP BY ALL

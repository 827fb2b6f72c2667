SELECT dataset,
       arg_max(failed.file_id, failed.queue_no) AS file_id,
       arg_max(coalesce(failed.outcome, failed.status), failed.queue_no) AS reason,
       serving.file_id AS serving_file_id,
       count(*) AS failed_count
FROM judged_uploads AS failed LEFT JOIN last_convertible AS serving USING (dataset)
WHERE failed.queue_no > coalesce(serving.queue_no, 0)
  AND (serving.file_id IS NOT NULL OR dataset || '.parquet' IN (SELECT path_suffix FROM targets))
GROUP BY ALL

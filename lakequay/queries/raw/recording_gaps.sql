SELECT path, count(millis) AS time_count,
       count(*) FILTER (step = 0) AS repeated_count,
       count(*) FILTER (step < 0) AS backward_count,
       min(step) FILTER (step > 0) AS shortest_step_ms,
       max(step) FILTER (step > 0) AS longest_step_ms
FROM judged_raws
LEFT JOIN (
    SELECT file_id, epoch_ms(try_cast(written AS TIMESTAMP)) AS millis,
           millis - lag(millis) OVER (PARTITION BY file_id ORDER BY line_no) AS step
    FROM (SELECT file_id, line_no, fields[list_position(names, 'Time')] AS written FROM data_rows)
    WHERE written >= '0001' AND length(written) = 23
      AND strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = written
) USING (file_id)
WHERE status = 'validated'
GROUP BY ALL

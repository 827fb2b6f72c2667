SELECT path, line_no,
       CASE WHEN line = data_rows.header THEN 'repeated_header'
            WHEN len(fields) < len(data_rows.names) THEN 'short'
            WHEN len(fields) > len(data_rows.names) THEN 'long'
            WHEN list_count(fields) = 0 THEN 'all_null'
       END AS fault,
       len(fields)::INT AS field_count, len(data_rows.names)::INT AS column_count, line
FROM judged_raws JOIN data_rows USING (file_id)
WHERE status = 'validated' AND fault IS NOT NULL

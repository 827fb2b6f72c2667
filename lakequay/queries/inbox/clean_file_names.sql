SELECT path, raw_name, renamed, count(*) AS upload_count FROM uploads GROUP BY ALL

SELECT header, len(names)::INT AS column_count, count(*) AS file_count,
       sum(row_count)::BIGINT AS row_count, lacking AS missing_columns, writable
FROM judged_raws
WHERE header IS NOT NULL
GROUP BY ALL

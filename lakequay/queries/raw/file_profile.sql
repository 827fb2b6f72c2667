SELECT path, header,
       CASE WHEN header IS NOT NULL THEN array_to_string(names, '|') END AS column_names,
       coalesce(len(names), 0)::INT AS column_count, row_count, byte_count
FROM judged_raws

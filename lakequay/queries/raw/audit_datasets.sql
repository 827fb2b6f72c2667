SELECT dataset, path,
       CASE WHEN path IS NULL THEN 'no_source'
            WHEN stored_names IS DISTINCT FROM [curated] THEN 'other_columns'
            WHEN stored_rows IS DISTINCT FROM converted_rows THEN 'other_rows'
            ELSE 'equal'
       END AS state,
       len(stored_rows) AS stored_row_count,
       row_count AS raw_row_count
FROM (
    SELECT dataset,
           list(DISTINCT [cell.name FOR cell IN cells]) AS stored_names,
           list_sort(list([cell.value FOR cell IN cells])) AS stored_rows
    FROM curated_rows
    GROUP BY ALL
)
LEFT JOIN (
    FROM judged_raws
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY modified_at DESC, path DESC) = 1
) USING (dataset)
LEFT JOIN (
    SELECT file_id, list_sort(list(list_resize(fields, len(names)))) AS converted_rows
    FROM data_rows
    GROUP BY ALL
) USING (file_id)

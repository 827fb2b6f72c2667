WITH chained AS (
    SELECT file_id, dataset, curated, coalesce(
               lag(curated) OVER (PARTITION BY dataset ORDER BY queue_no), stored_names
           ) AS replaced
    FROM judged_uploads LEFT JOIN stored_layouts USING (dataset)
    WHERE convertible
)
SELECT file_id, column_name, dataset,
       CASE WHEN list_contains(curated, column_name) THEN 'added' ELSE 'dropped' END AS drift
FROM (SELECT *, unnest(curated || replaced) AS column_name FROM chained)
WHERE list_contains(curated, column_name) <> list_contains(replaced, column_name)

WITH overwrites AS (
    SELECT dataset, file_id,
           [name FOR name IN curated IF list_contains(stored_names, name)] AS shared
    FROM last_convertible JOIN stored_layouts USING (dataset)
),
sides AS (
    SELECT dataset, false AS is_new,
           [[cell.value FOR cell IN cells IF cell.name = name][1] FOR name IN shared] AS compared
    FROM overwrites JOIN curated_rows USING (dataset)
    UNION ALL
    SELECT dataset, true, [fields[list_position(curated, name)] FOR name IN shared]
    FROM overwrites JOIN data_rows USING (file_id)
),
occurrences AS (
    SELECT dataset, compared,
           count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM sides GROUP BY ALL
)
SELECT dataset, file_id, len(shared)::INT AS shared_column_count,
       sum(least(old_count, new_count))::BIGINT AS kept_count,
       sum(greatest(new_count - old_count, 0))::BIGINT AS added_count,
       sum(greatest(old_count - new_count, 0))::BIGINT AS removed_count
FROM overwrites JOIN occurrences USING (dataset)
GROUP BY ALL

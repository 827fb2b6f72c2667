WITH other_readings AS (
    SELECT file_id, flatten(list(header_fields)) AS other_fields
    FROM layouts WHERE separator <> 'semicolon' GROUP BY ALL
),
lacks AS (
    SELECT *, list_filter(
               header_fields,
               lambda field: lower(regexp_replace(field, '[ ()]', '', 'g')) = lower(required_name)
           )[1] AS look_alike
    FROM judged_raws
    JOIN other_readings USING (file_id)
    JOIN (VALUES ('Time'), ('Vпр')) AS required(required_name)
        ON NOT list_contains(names, required_name)
    WHERE status = 'invalid'
)
SELECT path, required_name,
       CASE WHEN list_contains(other_fields, required_name) THEN 'separator'
            WHEN list_contains(header_fields, required_name) THEN 'repeated'
            WHEN look_alike IS NOT NULL THEN 'spelling'
            WHEN contains(header, chr(65533)) THEN 'encoding'
            ELSE 'absent'
       END AS cause,
       CASE WHEN cause = 'spelling' THEN look_alike END AS found_name
FROM lacks

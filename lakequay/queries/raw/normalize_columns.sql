SELECT *, column_name <> curated_name AS changed
FROM (
    SELECT path, (generate_subscripts(names, 1) - 1)::INT AS column_no,
           unnest(names) AS column_name, unnest(curated) AS curated_name
    FROM judged_raws
)

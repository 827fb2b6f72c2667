SELECT *, CASE WHEN curated_name = '' THEN 'empty' ELSE 'clash' END AS problem
FROM (
    SELECT path, (generate_subscripts(names, 1) - 1)::INT AS column_no,
           unnest(names) AS column_name, unnest(curated) AS curated_name
    FROM judged_raws
)
QUALIFY curated_name = '' OR count(*) OVER (PARTITION BY path, lower(curated_name)) > 1

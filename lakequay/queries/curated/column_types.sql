SELECT dataset, name AS column_name,
       CASE WHEN value_count = 0 THEN NULL
            WHEN 10 * numbers >= 9 * value_count THEN if(fractions > 0, 'decimal', 'integer')
            WHEN 10 * stamps >= 9 * value_count THEN 'timestamp'
            WHEN 10 * clocks >= 9 * value_count THEN 'time'
            ELSE 'text'
       END AS value_type,
       value_count,
       if(value_type = 'text', 0, value_count - greatest(numbers, stamps, clocks)) AS misfit_count,
       if(value_type = 'decimal', commas, 0) AS comma_count
FROM (
    SELECT dataset, name, count(value) AS value_count,
           count(*) FILTER (value SIMILAR TO ' *-?\d+([.,]\d+)? *') AS numbers,
           count(*) FILTER (value SIMILAR TO ' *-?\d+[.,]\d+ *') AS fractions,
           count(*) FILTER (value SIMILAR TO ' *-?\d+,\d+ *') AS commas,
           count(*) FILTER (value SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3})?') AS clocks,
           count(*) FILTER (
               value >= '0001' AND length(value) = 23
               AND strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = value
           ) AS stamps
    FROM stored_cells
    GROUP BY ALL
)

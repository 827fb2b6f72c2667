WITH parsed AS (
    SELECT dataset, name AS column_name, value, trim(value, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(replace(bare, ',', '.') AS DOUBLE))
                THEN try_cast(replace(bare, ',', '.') AS DOUBLE)
           END AS number,
           CASE WHEN length(bare) = 23 AND NOT starts_with(bare, '0000')
                 AND strftime(try_cast(bare AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = bare
                THEN try_cast(bare AS TIMESTAMP)
           END AS moment
    FROM stored_cells
    WHERE value IS NOT NULL
),
chosen AS (
    SELECT dataset, column_name,
           CASE WHEN 2 * count(moment) > count(*) THEN 'timestamp'
                WHEN 2 * count(number) <= count(*) THEN 'string'
                WHEN count(number) = count_if(regexp_full_match(bare, '[+-]?[0-9]{1,18}'))
                THEN 'bigint'
                ELSE 'double'
           END AS column_type
    FROM parsed
    GROUP BY ALL
),
fitted AS (
    SELECT *, CASE WHEN column_type IN ('bigint', 'double') THEN number END AS number_value,
           CASE WHEN column_type = 'timestamp' THEN moment END AS time_value
    FROM parsed JOIN chosen USING (dataset, column_name)
)
SELECT dataset, column_name, column_type,
       column_type <> 'string' AND number_value IS NULL AND time_value IS NULL AS junk,
       number_value, time_value,
       CASE WHEN number_value IS NULL AND time_value IS NULL THEN value END AS text_value
FROM fitted

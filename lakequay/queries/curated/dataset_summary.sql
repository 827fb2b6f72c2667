WITH written AS (
    SELECT dataset,
           [cell.value FOR cell IN cells IF cell.name = 'Time'][1] AS time_text,
           trim([cell.value FOR cell IN cells IF cell.name = 'Vпр'][1], ' ') AS speed_text
    FROM curated_rows
),
usable AS (
    SELECT dataset,
           CASE WHEN length(time_text) = 23 AND NOT starts_with(time_text, '0000')
                 AND strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = time_text
                THEN time_text
           END AS moment,
           CASE WHEN regexp_full_match(speed_text, '-?[0-9]+([.,][0-9]+)?')
                THEN replace(speed_text, ',', '.')::DOUBLE
           END AS speed
    FROM written
)
SELECT dataset, count(*) AS row_count,
       count(moment) AS time_count, min(moment) AS first_time, max(moment) AS last_time,
       count(speed) AS speed_count, min(speed) AS min_speed, max(speed) AS max_speed,
       avg(speed) AS mean_speed
FROM usable
GROUP BY ALL

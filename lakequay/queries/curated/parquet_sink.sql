SELECT dataset, name AS column_name, min(place)::INT AS column_no,
       count(*) AS row_count, count(value) AS value_count
FROM stored_cells
GROUP BY ALL

WITH accepted AS (SELECT * FROM judged_raws WHERE status = 'validated')
SELECT column_name, count(*) AS file_count,
       (SELECT count(*) FROM accepted) - count(*) AS rejected_file_count,
       ((SELECT sum(row_count) FROM accepted) - sum(row_count))::BIGINT AS rejected_row_count
FROM (SELECT DISTINCT path, row_count, unnest(names) AS column_name FROM accepted)
GROUP BY column_name

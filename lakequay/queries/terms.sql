-- Common table expressions that every query's SQL may use. Times are plain UTC.
inbox_entries AS (
    SELECT file_id, path,
           timezone('UTC', modified_at) AS modified_at,
           timezone('UTC', arrived_at) AS arrived_at,
           regexp_full_match(path, '[^/._][^/]*\.csv') AS pending
    FROM inbox_files
),
uploads AS (
    SELECT file_id, path, modified_at, arrived_at,
           left(path, length(path) - 4) AS stem,
           regexp_replace(
               regexp_replace(stem, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
               '  ?', '_', 'g'
           ) AS dataset,
           dataset || '.csv' AS raw_name,
           '/lake/raw/' || raw_name AS raw_path,
           dataset <> stem AS renamed,
           row_number() OVER (ORDER BY modified_at, path, file_id) AS queue_no
    FROM inbox_entries
    WHERE pending
),
polls AS (
    SELECT timezone('UTC', polled_at) AS polled_at, path,
           timezone('UTC', modified_at) AS modified_at, byte_count,
           regexp_full_match(path, '[^/._][^/]*\.csv') AS pending
    FROM inbox_polls
),
raws AS (
    SELECT path, file_id, timezone('UTC', modified_at) AS modified_at,
           regexp_replace(string_split(path, '/')[-1], '(?s)^(\.*[^.].*)\.[^.]*$', '\1') AS dataset
    FROM raw_files
),
targets AS (
    SELECT path_suffix, timezone('UTC', modified_at) AS modified_at,
           regexp_replace(path_suffix, '(?s)^(\.*[^.].*)\.[^.]*$', '\1') AS stem
    FROM target_entries
),
-- The lines that reading keeps. The header has row_no 0.
read_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no
    FROM (
        SELECT file_id, line_no,
               CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id)
                    THEN regexp_replace(line, '^\x{FEFF}|\r$', '', 'g')
                    ELSE regexp_replace(line, '\r$', '')
               END AS line
        FROM file_lines
    )
    WHERE regexp_matches(line, '[^\x00-\x20]')
),
split_lines AS NOT MATERIALIZED (
    SELECT read_lines.*, separator,
           list_transform(
               CASE separator
                   WHEN 'semicolon'
                   THEN regexp_extract_all(';' || line, ';(("([^"\\]|\\.?)*"?)?[^;]*)', 1)
                   WHEN 'comma'
                   THEN regexp_extract_all(',' || line, ',(("([^"\\]|\\.?)*"?)?[^,]*)', 1)
                   ELSE regexp_extract_all(chr(9) || line, '\t(("([^"\\]|\\.?)*"?)?[^\t]*)', 1)
               END,
               lambda field: nullif(
                   CASE WHEN regexp_matches(field, '^"(([^"\\]|\\.|\\$)*)("[\x00-\x20]*)?$')
                        THEN regexp_replace(
                            regexp_extract(field, '^"(([^"\\]|\\.|\\$)*)', 1), '\\(["\\])', '\1', 'g'
                        )
                        ELSE field
                   END, '')
           ) AS fields
    FROM read_lines, (VALUES ('semicolon'), ('comma'), ('tab')) AS separators(separator)
),
layouts AS NOT MATERIALIZED (
    SELECT *,
           nullif(concat_ws(', ',
               CASE WHEN NOT list_contains(names, 'Time') THEN '<Time>' END,
               CASE WHEN NOT list_contains(names, 'Vпр') THEN '<Vпр>' END
           ), '') AS lacking,
           NOT list_contains(curated, '')
               AND list_unique([lower(name) FOR name IN curated]) = len(curated) AS writable
    FROM (
        SELECT *, [replace(regexp_replace(name, '[()]', '', 'g'), ' ', '_') FOR name IN names] AS curated
        FROM (
            SELECT file_id, separator, line AS header, fields AS header_fields,
                   list_transform(fields, lambda field, place: CASE
                       WHEN field IS NULL THEN '_c' || (place - 1)
                       WHEN len(list_filter(fields, lambda other: lower(other) = lower(field))) > 1
                       THEN field || (place - 1)
                       ELSE field
                   END) AS names
            FROM split_lines
            WHERE row_no = 0
        )
    )
),
split_rows AS NOT MATERIALIZED (
    SELECT *,
           coalesce(array_to_string([
               cell.name || '=' || cell.value
               FOR cell IN list_sort(
                   list_transform(curated, lambda name, place: {'name': name, 'value': fields[place]})
               )
               IF cell.value IS NOT NULL
           ], '|'), '') AS row_text
    FROM split_lines JOIN layouts USING (file_id, separator)
    WHERE row_no > 0
),
data_rows AS NOT MATERIALIZED (
    SELECT * FROM split_rows WHERE separator = 'semicolon'
),
profiles AS (
    SELECT file_id, header, header_fields, names, curated,
           coalesce(layouts.writable, false) AS writable,
           CASE WHEN header IS NULL THEN '<Time>, <Vпр>' ELSE layouts.lacking END AS lacking,
           coalesce(last_row_no, 0) AS row_count,
           coalesce(size, 0)::BIGINT AS byte_count,
           CASE WHEN row_count = 0 THEN 'empty'
                WHEN layouts.lacking IS NOT NULL THEN 'invalid'
                ELSE 'validated'
           END AS status,
           CASE WHEN status = 'invalid' THEN layouts.lacking END AS missing_columns
    FROM (SELECT file_id FROM inbox_files UNION SELECT file_id FROM raw_files)
    LEFT JOIN (SELECT * FROM layouts WHERE separator = 'semicolon') AS layouts USING (file_id)
    LEFT JOIN (SELECT file_id, max(row_no) AS last_row_no FROM read_lines GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, sum(strlen(line) + 1) AS size FROM file_lines GROUP BY ALL) USING (file_id)
),
judged_raws AS (
    SELECT *, status = 'validated' AND writable AND regexp_matches(dataset, '^[^._]') AS convertible
    FROM raws JOIN profiles USING (file_id)
),
judged_uploads AS (
    SELECT *,
           CASE WHEN status <> 'validated' THEN NULL
                WHEN NOT convertible THEN 'conversion_failed'
                WHEN dataset IN (SELECT stem FROM targets)
                  OR count_if(convertible) OVER (PARTITION BY dataset ORDER BY queue_no) > 1
                THEN 'converted_overwrite'
                ELSE 'converted'
           END AS outcome
    FROM (
        SELECT *, status = 'validated' AND writable AND regexp_matches(dataset, '^[^._]') AS convertible
        FROM uploads JOIN profiles USING (file_id)
    )
),
last_convertible AS (
    SELECT * FROM judged_uploads
    WHERE convertible
    QUALIFY queue_no = max(queue_no) OVER (PARTITION BY dataset)
),
upload_messages AS (
    SELECT file_id, 1 AS seq, 'renamed' AS code, path || ': renamed to ' || raw_name AS text
    FROM uploads WHERE renamed
    UNION ALL
    SELECT file_id, 2, 'landed', raw_name || ': stored in the raw zone' FROM uploads
    UNION ALL
    SELECT file_id, 3, status, raw_name || CASE status
               WHEN 'empty' THEN ': no data rows'
               WHEN 'invalid' THEN ': missing columns ' || missing_columns
               ELSE ': passed validation'
           END
    FROM judged_uploads
    UNION ALL
    SELECT file_id, 4, outcome, raw_name || CASE outcome
               WHEN 'converted' THEN ': written to ' || dataset || '.parquet'
               WHEN 'converted_overwrite' THEN ': replaced ' || dataset || '.parquet'
               ELSE ': conversion failed'
           END
    FROM judged_uploads WHERE outcome IS NOT NULL
),
stored_cells AS NOT MATERIALIZED (
    SELECT dataset, unnest(cells, recursive := true), generate_subscripts(cells, 1) - 1 AS place
    FROM curated_rows
),
stored_layouts AS (
    SELECT dataset, list(DISTINCT name) AS stored_names FROM stored_cells GROUP BY ALL
),
validations AS (
    SELECT DISTINCT request_id, timezone('UTC', requested_at) AS requested_at, path_to_file
    FROM validation_requests
),
verdicts AS (
    SELECT validations.*, row_count, missing_columns,
           CASE WHEN path_to_file IS NULL THEN 'missing_parameter'
                ELSE coalesce(judged_raws.status, 'not_found')
           END AS status,
           string_split(path_to_file, '/')[-1] AS source_file
    FROM validations LEFT JOIN judged_raws ON path = path_to_file
),
conversions AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', requested_at) AS requested_at)
    FROM conversion_requests
),
successful_conversions AS (
    SELECT conversions.*, curated, row_count,
           row_number() OVER (
               PARTITION BY path_to_target_file ORDER BY requested_at DESC, request_id DESC
           ) = 1 AS kept
    FROM conversions JOIN judged_raws ON path = path_to_source_file
    WHERE writable AND path_to_target_file <> ''
),
records AS (
    SELECT topic, partition_no, record_offset, sent_at, text,
           regexp_extract(text, '(?s)^.*?: (.*)$', 1) AS rest,
           CASE WHEN starts_with(rest, 'renamed to ') THEN 'renamed'
                WHEN rest = 'stored in the raw zone' THEN 'landed'
                WHEN rest = 'no path given' THEN 'missing_parameter'
                WHEN rest = 'not found' THEN 'not_found'
                WHEN rest = 'no data rows' THEN 'empty'
                WHEN starts_with(rest, 'missing columns ') THEN 'invalid'
                WHEN rest = 'passed validation' THEN 'validated'
                WHEN starts_with(rest, 'written to ') THEN 'converted'
                WHEN starts_with(rest, 'replaced ') THEN 'converted_overwrite'
                WHEN rest = 'conversion failed' THEN 'conversion_failed'
                ELSE 'other'
           END AS code,
           CASE WHEN code = 'renamed' THEN 1
                WHEN code = 'landed' THEN 2
                WHEN starts_with(code, 'conver') THEN 4
                WHEN code <> 'other' THEN 3
           END AS seq,
           CASE WHEN code = 'renamed' THEN substr(rest, 12)
                WHEN code NOT IN ('other', 'missing_parameter') THEN string_split(text, ': ')[1]
           END AS file_name
    FROM (
        SELECT DISTINCT topic, partition_no, record_offset,
               timezone('UTC', sent_at) AS sent_at, try(decode(record_value)) AS text
        FROM topic_messages
    )
),
attempts AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', attempted_at) AS attempted_at) FROM delivery_log
)

SELECT request_id, CASE WHEN path_to_file IS NULL THEN 'admin' ELSE 'user' END AS topic,
       status AS code,
       CASE status
           WHEN 'missing_parameter' THEN 'request ' || request_id || ': no path given'
           WHEN 'not_found' THEN source_file || ': not found'
           WHEN 'empty' THEN source_file || ': no data rows'
           WHEN 'invalid' THEN source_file || ': missing columns ' || missing_columns
           ELSE source_file || ': passed validation'
       END AS text
FROM verdicts

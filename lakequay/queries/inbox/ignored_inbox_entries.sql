SELECT file_id, path,
       CASE WHEN contains(path, '/') THEN 'subfolder'
            WHEN left(path, 1) IN ('.', '_') THEN 'hidden'
            WHEN ends_with(lower(path), '.csv') THEN 'extension_case'
            ELSE 'other_extension'
       END AS reason
FROM inbox_entries
WHERE NOT pending

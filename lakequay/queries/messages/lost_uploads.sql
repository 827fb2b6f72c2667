SELECT file_name, count(*) AS landed_count, max(sent_at) AS last_landed_at
FROM records
WHERE code = 'landed' AND '/lake/raw/' || file_name NOT IN (SELECT path FROM raws)
GROUP BY ALL

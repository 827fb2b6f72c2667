SELECT file_id, queue_no, stem, dataset AS clean_stem, renamed, raw_path,
       '/lake/curated/' || dataset || '.parquet' AS target_path
FROM uploads

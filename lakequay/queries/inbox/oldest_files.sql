SELECT file_id, path, modified_at FROM uploads WHERE queue_no = 1

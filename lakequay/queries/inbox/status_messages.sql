SELECT file_id, seq, 'user' AS topic, code, text FROM upload_messages

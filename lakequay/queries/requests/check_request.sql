SELECT requested_at, request_id FROM validations WHERE path_to_file IS NULL

SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
       file_id <> original_file_id AS is_redelivery
FROM upload_files

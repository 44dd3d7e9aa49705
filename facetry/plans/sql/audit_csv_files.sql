SELECT file_id, header_ok,
       CASE WHEN header_ok THEN len([r FOR r IN records IF len(r) = 7]) END AS good_records,
       CASE WHEN header_ok THEN len([r FOR r IN records IF len(r) <> 7]) END AS bad_records,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM {{csv_records}} JOIN csv_files USING (file_id)

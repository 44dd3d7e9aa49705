SELECT view_no AS view_id, id, url_name, name, source,
       left(current_date::VARCHAR, 7) AS release_label, 'v2' AS schema_version
FROM {{numbered_views}}

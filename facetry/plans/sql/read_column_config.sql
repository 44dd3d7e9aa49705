SELECT view_no AS view_id, url_name AS view_url_name, view_name, source, rank AS column_rank,
       enable_by_default, hidden, column_name, label AS column_label, type AS column_type, sortable,
       url, delimiter
FROM {{view_columns}}

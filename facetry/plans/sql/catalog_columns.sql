SELECT (row_number() OVER (ORDER BY view_no, rank))::INT AS view_column_id, view_no AS view_id,
       column_name AS name, label, type, sortable, url, delimiter, hidden, rank, enable_by_default
FROM {{view_columns}}

SELECT (row_number() OVER (ORDER BY list_pos))::INT AS view_no, * FROM view_defs

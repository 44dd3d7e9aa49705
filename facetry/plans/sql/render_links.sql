SELECT view_id, column_name, cell, replace(url, '{}', cell) AS href, row_count
FROM {{link_cells}} WHERE type = 'link'

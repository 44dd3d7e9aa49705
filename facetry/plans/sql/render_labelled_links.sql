SELECT view_id, column_name, cell, split_part(cell, '|', 1) AS link_text,
       CASE WHEN contains(cell, '|') THEN substr(cell, strpos(cell, '|') + 1) END AS href,
       coalesce(link_text <> '' AND href <> '', false) AS is_complete, row_count
FROM {{link_cells}} WHERE type = 'labelled-link'

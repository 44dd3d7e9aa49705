WITH pieces AS (
    SELECT *, unnest(string_split(cell, delimiter)) AS link_text,
           generate_subscripts(string_split(cell, delimiter), 1)::INT AS piece_no
    FROM {{link_cells}} WHERE type = 'array-link'
)
SELECT view_id, column_name, cell, piece_no, link_text, replace(url, '{}', link_text) AS href, row_count
FROM pieces WHERE link_text <> ''

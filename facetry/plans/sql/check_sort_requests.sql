SELECT r.view_id, sort_column, count(DISTINCT request_id) AS request_count, any_value(CASE
    WHEN r.view_id NOT IN (SELECT id FROM view_defs) THEN 'unknown_view'
    WHEN column_name IS NULL THEN 'unknown_column'
    WHEN hidden THEN 'hidden'
    WHEN NOT sortable THEN 'not_sortable'
    ELSE 'allowed' END) AS verdict
FROM filter_requests r
LEFT JOIN {{view_columns}} c ON c.view_id = r.view_id AND column_name = sort_column
WHERE r.view_id IS NOT NULL AND sort_column IS NOT NULL
GROUP BY r.view_id, sort_column

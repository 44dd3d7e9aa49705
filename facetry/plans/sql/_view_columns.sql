WITH shown AS (
    SELECT v.*, c.column_name, c.position, c.label AS default_label,
           list_position([l.name FOR l IN listed_columns], c.column_name) AS listed_at,
           [o FOR o IN overrides IF o.name = c.column_name][1] AS override
    FROM {{numbered_views}} v JOIN {{dataset_columns}} c ON c.dataset = v.source
)
SELECT view_no, id AS view_id, url_name, name AS view_name, source, column_name,
       coalesce(nullif(override.label, ''), default_label) AS label,
       coalesce(override.type, 'string') AS type, coalesce(override.sortable, true) AS sortable,
       override.url AS url, override.delimiter AS delimiter,
       coalesce(override.hidden, false) AS hidden,
       (row_number() OVER (PARTITION BY id ORDER BY listed_at NULLS LAST, position))::INT AS rank,
       coalesce(listed_columns[listed_at].enabled, true) AS enable_by_default
FROM shown
WHERE listed_at IS NOT NULL OR include_remaining_columns

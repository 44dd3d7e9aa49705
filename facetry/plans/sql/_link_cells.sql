SELECT id AS view_id, column_name, cell, o.type AS type, o.url AS url, o.delimiter AS delimiter,
       count(*) AS row_count
FROM (SELECT id, source, unnest(overrides) AS o FROM view_defs) v
JOIN {{dataset_cells}} c ON c.source = v.source AND column_name = o.name
WHERE o.hidden IS NOT TRUE
GROUP BY ALL

WITH per_view AS (
    SELECT draft_id, config, unnest(json_keys(config, '$.columns')) AS view_id,
           unnest(json_extract(config, '$.columns.*')) AS by_column
    FROM {{drafts}}
), overrides AS (
    SELECT *, unnest(json_keys(by_column)) AS column_name, unnest(json_extract(by_column, '$.*')) AS o
    FROM per_view
), findings AS (
    SELECT draft_id, view_id, column_name, unnest([
        CASE WHEN NOT list_contains(json_extract_string(config, '$.views[*].id'), view_id)
             THEN 'unknown_view' END,
        CASE WHEN (o ->> 'type') NOT IN ('string', 'link', 'array-link', 'labelled-link')
             THEN 'bad_type' END,
        CASE WHEN (o ->> 'type') IN ('link', 'array-link') AND NOT json_exists(o, 'url')
             THEN 'url_missing' END,
        CASE WHEN (o ->> 'type') = 'array-link' AND NOT json_exists(o, 'delimiter')
             THEN 'delimiter_missing' END]) AS rule
    FROM overrides
)
SELECT * FROM findings WHERE rule IS NOT NULL
UNION
SELECT draft_id, view_id, column_name, 'unknown_column'
FROM overrides JOIN {{draft_view_schemas}} USING (draft_id, view_id)
WHERE NOT list_contains(stored || created, column_name)

WITH typed AS (
    SELECT *, definition ->> 'type' AS kind, json_keys(definition) AS given,
           json_keys(definition, '$.query_columns') AS roles, definition ->> 'match' AS matching,
           CASE kind WHEN 'select_list' THEN ['filter_labels'] WHEN 'select' THEN ['match']
                     WHEN 'select_in' THEN ['match'] WHEN 'list_contains' THEN []
                     WHEN 'range' THEN [] WHEN 'location' THEN ['query_columns', 'regex'] END AS needs
    FROM {{draft_filters}}
), attributes AS (
    SELECT *, unnest(list_distinct(list_concat(given, ['id', 'label', 'type'], needs))) AS attribute
    FROM typed
)
SELECT draft_id, filter_pos, attribute, CASE
    WHEN NOT list_contains(given, attribute) THEN 'missing'
    WHEN needs IS NULL THEN if(attribute = 'type', 'bad_value', NULL)
    WHEN attribute = 'query_columns' AND kind = 'location' THEN
        if(list_has_all(roles, ['region', 'start', 'end'])
           AND list_has_all(['region', 'start', 'end', 'strand', 'bin'], roles), NULL, 'bad_value')
    WHEN attribute = 'query_columns' THEN if(roles = ['column'], NULL, 'bad_value')
    WHEN attribute IN ('min', 'max') AND kind = 'range' THEN NULL
    WHEN NOT list_contains(needs || ['id', 'label', 'type'], attribute) THEN 'forbidden'
    WHEN attribute = 'match' AND matching <> 'exact' AND (kind, matching) <> ('select', 'prefix')
        THEN 'bad_value'
    END AS problem
FROM attributes WHERE problem IS NOT NULL

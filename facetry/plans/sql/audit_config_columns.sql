WITH views AS (SELECT *, stored || created AS available FROM {{draft_view_schemas}}),
named AS (
    SELECT draft_id, view_id, available, 'listed_missing' AS rule,
           unnest(json_extract_string(body, '$.columns[*].name')) AS column_name
    FROM views
    UNION ALL
    SELECT draft_id, views.view_id, available, 'query_missing',
           unnest(json_extract_string(definition, '$.query_columns.*'))
    FROM views JOIN {{draft_members}} USING (draft_id, view_rank)
), new_columns AS (
    SELECT *, unnest(created) AS column_name, generate_subscripts(created, 1) AS place FROM views
)
SELECT * FROM (
    SELECT draft_id, view_id, rule, column_name FROM named
    WHERE NOT list_contains(available, column_name)
    UNION
    SELECT draft_id, view_id, 'name_clash', column_name FROM new_columns
    WHERE list_contains([lower(n) FOR n IN available[:len(stored) + place - 1]], lower(column_name))
) WHERE view_id IS NOT NULL

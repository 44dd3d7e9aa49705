WITH datasets AS (
    SELECT draft_id, unnest(found) AS dataset, generate_subscripts(found, 1) AS place
    FROM (SELECT draft_id, json_extract(datasets, '$[*]') AS found FROM {{drafts}})
), firsts AS (
    SELECT draft_id, dataset ->> 'name' AS name, arg_min(dataset, place) AS dataset
    FROM datasets GROUP BY 1, 2
)
SELECT v.*, body ->> 'id' AS view_id, stored,
       json_extract_string(dataset, '$.create_columns[*].name') AS created
FROM {{draft_views}} v
JOIN firsts d ON d.draft_id = v.draft_id AND d.name = (body ->> 'source')
JOIN {{source_columns}} s ON s.path = (dataset ->> 'path')

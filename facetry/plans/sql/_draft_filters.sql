SELECT draft_id, unnest(found) AS definition, generate_subscripts(found, 1)::INT AS filter_pos
FROM (SELECT draft_id, json_extract(config, '$.filters[*]') AS found FROM {{drafts}})

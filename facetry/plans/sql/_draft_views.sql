SELECT draft_id, unnest(found) AS body, generate_subscripts(found, 1)::INT AS view_rank
FROM (SELECT draft_id, json_extract(config, '$.views[*]') AS found FROM {{drafts}})

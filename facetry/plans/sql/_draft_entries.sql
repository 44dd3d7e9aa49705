SELECT draft_id, view_rank, body ->> 'id' AS view_id, unnest(found) AS entry,
       generate_subscripts(found, 1)::INT AS group_rank
FROM (SELECT *, json_extract(body, '$.filters[*]') AS found FROM {{draft_views}})

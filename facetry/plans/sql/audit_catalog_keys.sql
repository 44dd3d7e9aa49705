WITH views AS {{draft_views}},
keys AS (
    SELECT draft_id, 'view_id' AS catalog_key, 0 AS view_rank, body ->> 'id' AS key_value FROM views
    UNION ALL SELECT draft_id, 'url_name', 0, body ->> 'url_name' FROM views
    UNION ALL SELECT draft_id, 'filter_id', 0, view_id || '_' || filter_id FROM {{draft_members}}
    UNION ALL
    SELECT draft_id, 'group_id', view_rank, coalesce(entry ->> 'group_id', entry ->> 'filter_id')
    FROM {{draft_entries}}
    UNION ALL
    SELECT draft_id, 'column_name', view_rank, unnest(json_extract_string(body, '$.columns[*].name'))
    FROM views
)
SELECT *, count(*) AS occurrences FROM keys WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

SELECT draft_id, view_rank, group_rank, filter_rank, view_id,
       coalesce(entry ->> 'group_id', entry ->> 'filter_id') AS group_id, filter_id,
       definition ->> 'type' AS filter_type,
       coalesce(definition ->> '$.query_columns.column', definition ->> 'id') AS target
FROM {{draft_members}}

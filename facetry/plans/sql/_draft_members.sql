WITH entries AS (
    SELECT *, if(json_exists(entry, 'filters') OR json_exists(entry, 'group_id'),
                 json_extract(entry, '$.filters[*]'), [entry]) AS members
    FROM {{draft_entries}}
), members AS (
    SELECT *, unnest(members) ->> 'filter_id' AS filter_id,
           generate_subscripts(members, 1)::INT AS filter_rank
    FROM entries
), definitions AS (
    SELECT draft_id, definition ->> 'id' AS filter_id, arg_min(definition, filter_pos) AS definition
    FROM {{draft_filters}} GROUP BY 1, 2
)
SELECT * FROM members LEFT JOIN definitions USING (draft_id, filter_id)

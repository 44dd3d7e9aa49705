WITH entries AS (
    SELECT view_no, id AS view_id, url_name, name AS view_name, source,
           unnest(filters) AS entry, generate_subscripts(filters, 1)::INT AS group_rank
    FROM {{numbered_views}}
), filled AS (
    SELECT *, if(entry.group_id IS NULL, [entry.filter_id], [f.filter_id FOR f IN entry.filters])
                  AS members
    FROM entries
)
SELECT filled.*, (row_number() OVER (ORDER BY view_no, group_rank))::INT AS group_no,
       coalesce(entry.group_id, entry.filter_id) AS group_id,
       coalesce(nullif(d.label, ''), if(entry.group_id IS NULL, entry.filter_id, entry.group_label))
           AS group_label
FROM filled LEFT JOIN filter_defs d ON d.id = if(len(members) = 1, members[1], NULL)

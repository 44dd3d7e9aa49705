WITH members AS (
    SELECT *, unnest(members) AS filter_id, generate_subscripts(members, 1)::INT AS filter_rank
    FROM {{view_groups}}
)
SELECT *, (row_number() OVER (ORDER BY group_no, filter_rank))::INT AS filter_no,
       coalesce(query_columns.column, id) AS target,
       '{' || concat_ws(',',
           '"column":' || to_json(if(query_columns IS NULL, id, query_columns.column)),
           '"region":' || to_json(query_columns.region), '"start":' || to_json(query_columns.start),
           '"end":' || to_json(query_columns.end), '"strand":' || to_json(query_columns.strand),
           '"bin":' || to_json(query_columns.bin)) || '}' AS columns_json
FROM members JOIN filter_defs ON id = filter_id

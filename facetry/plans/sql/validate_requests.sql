WITH valid AS (SELECT list(location) AS locations FROM {{parsed_locations}}),
judged AS (
    SELECT request_id, filter_id, CASE
        WHEN view_id IS NULL OR view_id NOT IN (SELECT id FROM view_defs) THEN 'unknown_view'
        WHEN filter_id IS NULL THEN NULL
        WHEN filter_type IS NULL THEN 'filter_not_offered'
        WHEN filter_type = 'range' THEN
            CASE WHEN NOT isnan(low) AND NOT isnan(high) AND low > high THEN 'reversed_range' END
        WHEN coalesce(list_count(terms), 0) = 0 THEN 'no_terms'
        WHEN filter_type = 'location' THEN
            if(list_has_all((SELECT locations FROM valid), terms), NULL, 'bad_location')
        END AS problem
    FROM filter_requests LEFT JOIN {{view_filters}} USING (view_id, filter_id)
)
SELECT request_id, problem,
       coalesce(list(DISTINCT filter_id ORDER BY filter_id) FILTER (filter_id IS NOT NULL), [])
           AS filter_ids
FROM judged WHERE problem IS NOT NULL GROUP BY request_id, problem

SELECT view_id, filter_id, source, count(value_rank) AS value_count,
       CASE WHEN value_count = 0 THEN 'empty' WHEN value_count > 60 THEN 'too_many' ELSE 'ok' END
           AS status
FROM {{view_filters}} LEFT JOIN {{pick_lists}} USING (view_id, filter_id)
WHERE filter_type = 'select_list'
GROUP BY view_id, filter_id, source

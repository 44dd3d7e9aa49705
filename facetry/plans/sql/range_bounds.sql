WITH numbers AS (
    SELECT source, column_name AS target, cell,
           CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM {{dataset_cells}}
)
SELECT view_id, filter_id, count(number) AS number_count,
       count(cell) - count(number) AS unreadable_count,
       min(number) AS data_min, max(number) AS data_max,
       coalesce(min_value, data_min) AS range_min, coalesce(max_value, data_max) AS range_max
FROM {{view_filters}} LEFT JOIN numbers USING (source, target)
WHERE filter_type = 'range'
GROUP BY view_id, filter_id, min_value, max_value

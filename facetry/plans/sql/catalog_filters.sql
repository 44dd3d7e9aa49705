SELECT filter_no AS view_filter_id, group_no AS view_filter_group_id,
       view_id || '_' || filter_id AS id, label, filter_type, match_type, filter_rank AS rank,
       min_value AS min, max_value AS max, columns_json AS query_columns, regex
FROM {{view_filters}}

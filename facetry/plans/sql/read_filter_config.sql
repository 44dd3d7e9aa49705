SELECT view_no AS view_dbid, view_id, url_name AS view_url_name, view_name, source, group_id,
       group_label, group_rank, filter_rank, filter_no AS view_filter_id,
       view_id || '_' || filter_id AS filter_name, label AS filter_label, filter_type, match_type,
       min_value AS min, max_value AS max, columns_json AS query_columns, regex
FROM {{view_filters}}

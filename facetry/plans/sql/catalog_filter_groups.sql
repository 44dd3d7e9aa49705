SELECT group_no AS view_filter_group_id, view_no AS view_id, group_id AS id, group_label AS label,
       group_rank AS rank
FROM {{view_groups}}

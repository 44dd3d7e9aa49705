SELECT 'dataset' AS kind, dataset AS table_name, row_count, count(*)::INT AS column_count
FROM {{dataset_sizes}} JOIN {{dataset_columns}} USING (dataset) GROUP BY dataset, row_count
UNION ALL SELECT 'catalog', 'view', count(*), NULL FROM view_defs
UNION ALL SELECT 'catalog', 'view_filter_group', count(*), NULL FROM {{view_groups}}
UNION ALL SELECT 'catalog', 'view_filter', count(*), NULL FROM {{view_filters}}
UNION ALL SELECT 'catalog', 'view_filter_value', count(*), NULL FROM {{pick_lists}}
UNION ALL SELECT 'catalog', 'view_column', count(*), NULL FROM {{view_columns}}
UNION ALL SELECT 'catalog', 'release', 1, NULL

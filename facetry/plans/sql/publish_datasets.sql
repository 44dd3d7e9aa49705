SELECT dataset AS table_name, column_name, position, row_count, coalesce(filled, 0) AS filled_count
FROM {{dataset_columns}} JOIN {{dataset_sizes}} USING (dataset)
LEFT JOIN (SELECT source AS dataset, column_name, count(*) AS filled FROM {{dataset_cells}} GROUP BY ALL)
    USING (dataset, column_name)

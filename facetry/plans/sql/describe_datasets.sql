SELECT * FROM {{dataset_columns}}

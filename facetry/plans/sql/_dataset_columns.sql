WITH schemas AS (
    SELECT name, stored, stored || [c.name FOR c IN create_columns] AS names
    FROM dataset_defs JOIN {{source_columns}} USING (path)
), listed AS (
    SELECT name, stored, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM schemas
)
SELECT name AS dataset, place::INT AS position, column_name,
       upper(replace(column_name, '_', ' ')[1]) || replace(column_name, '_', ' ')[2:] AS label,
       place > len(stored) AS is_computed
FROM listed

WITH cells AS (
    SELECT 'phenotypes' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT json_array(COLUMNS(*)) FROM phenotypes) ON COLUMNS(*))
    UNION ALL SELECT 'genotypes', name, value
    FROM (UNPIVOT (SELECT json_array(COLUMNS(*)) FROM genotypes) ON COLUMNS(*))
    UNION ALL SELECT 'genes', name, value
    FROM (UNPIVOT (SELECT json_array(COLUMNS(*)) FROM genes) ON COLUMNS(*))
), typed AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, value, value ->> 0 AS cell
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('phenotypes', 'genotypes', 'genes')
)
SELECT table_name, column_name, count(value) AS row_count, count(value) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length,
       distinct_count BETWEEN 1 AND 60 AS fits_pick_list
FROM typed GROUP BY table_name, column_name, is_text

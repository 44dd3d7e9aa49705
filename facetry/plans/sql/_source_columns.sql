SELECT table_name, table_name || '.parquet' AS path,
       list(column_name ORDER BY ordinal_position) AS stored
FROM information_schema.columns
WHERE table_name IN ('phenotypes', 'genotypes', 'genes')
GROUP BY table_name

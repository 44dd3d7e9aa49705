-- Every non-null cell of the three datasets, as text.
SELECT 'phenotype' AS source, name AS column_name, value AS cell
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{phenotype_dataset}}) ON COLUMNS(*))
UNION ALL
SELECT 'genotype', name, value
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{genotype_dataset}}) ON COLUMNS(*))
UNION ALL
SELECT 'gene', name, value
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{gene_dataset}}) ON COLUMNS(*))

SELECT 'phenotype' AS dataset, count(*) AS row_count, count(DISTINCT test_id) AS distinct_ids
FROM phenotypes
UNION ALL SELECT 'genotype', count(*), count(DISTINCT id) FROM genotypes
UNION ALL SELECT 'gene', count(*), count(DISTINCT id) FROM genes

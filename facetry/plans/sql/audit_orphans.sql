WITH dangling AS (
    SELECT 'element_sample' AS check_name, biosample_id AS missing_value
    FROM genotypes ANTI JOIN phenotypes USING (biosample_id)
    UNION ALL SELECT 'test_sample', biosample_id
    FROM phenotypes ANTI JOIN genotypes USING (biosample_id)
    UNION ALL SELECT 'element_taxon', taxon_id::VARCHAR FROM genotypes ANTI JOIN taxa USING (taxon_id)
    UNION ALL SELECT 'taxon_parent', parent_id::VARCHAR
    FROM taxa WHERE parent_id NOT IN (SELECT taxon_id FROM taxa)
    UNION ALL SELECT 'deleted_test', test_id::VARCHAR
    FROM phenotype_changes ANTI JOIN phenotypes USING (test_id) WHERE is_delete
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL

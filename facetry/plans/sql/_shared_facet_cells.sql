UNPIVOT (
    SELECT 'phenotypes' AS origin, biosample_id, antibiotic_name, species, genus FROM phenotypes
    UNION ALL
    SELECT 'genotypes', biosample_id, antibiotic_name, species, genus FROM genotypes
) ON antibiotic_name, species, genus INTO NAME facet VALUE value

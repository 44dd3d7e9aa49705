SELECT test_id, biosample_id, antibiotic_name, resistance_phenotype, measurement_sign, measurement,
       measurement_units, change_id, changed_at
FROM phenotype_changes
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_delete
UNION ALL
SELECT test_id, biosample_id, antibiotic_name, resistance_phenotype, measurement_sign, measurement,
       measurement_units, NULL, NULL
FROM phenotypes ANTI JOIN phenotype_changes USING (test_id)

WITH both_states AS (
    SELECT true AS is_old, antibiotic_name, resistance_phenotype, measurement_units FROM phenotypes
    UNION ALL
    SELECT false, antibiotic_name, resistance_phenotype, measurement_units FROM {{changed_tests}}
)
SELECT name AS facet, value, count(*) FILTER (is_old) AS old_count,
       count(*) FILTER (NOT is_old) AS new_count,
       CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'kept' END AS status
FROM (UNPIVOT both_states ON antibiotic_name, resistance_phenotype, measurement_units)
GROUP BY name, value

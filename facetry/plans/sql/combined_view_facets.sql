SELECT facet, value, label, count(*) AS row_count, count(DISTINCT test_id) AS test_count
FROM {{test_facet_cells}} JOIN genotypes USING (biosample_id, antibiotic_ontology)
GROUP BY facet, value, label

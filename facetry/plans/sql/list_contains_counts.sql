SELECT term, count(id) AS row_count, count(DISTINCT species) AS species_count
FROM (SELECT DISTINCT term FROM {{gene_terms}} WHERE filter_id = 'taxonomy_ancestor')
LEFT JOIN genes ON list_contains(taxonomy_ancestor, term)
GROUP BY term

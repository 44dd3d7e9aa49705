SELECT term, request_count, count(id) AS row_count, count(DISTINCT genome_accession) AS genome_count
FROM (SELECT term, count(*) AS request_count FROM {{gene_terms}}
      WHERE filter_id = 'species_search' GROUP BY term)
LEFT JOIN genes ON species = term
GROUP BY term, request_count

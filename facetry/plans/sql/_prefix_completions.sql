SELECT term AS prefix, genome_accession, count(genome_accession) AS row_count
FROM (SELECT DISTINCT term FROM {{gene_terms}} WHERE filter_id = 'accession_search')
LEFT JOIN genes ON starts_with(genome_accession, term)
GROUP BY term, genome_accession

SELECT request_id, term, id IS NOT NULL AS found, species, genome_accession, biotype
FROM {{gene_terms}} LEFT JOIN genes ON id = term WHERE filter_id = 'id'

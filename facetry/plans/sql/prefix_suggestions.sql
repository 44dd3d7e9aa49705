SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY row_count DESC, genome_accession))::INT
           AS suggestion_rank,
       genome_accession, row_count
FROM {{prefix_completions}} WHERE row_count > 0 QUALIFY suggestion_rank <= 10

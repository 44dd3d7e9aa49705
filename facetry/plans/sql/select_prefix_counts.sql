SELECT prefix, sum(row_count)::BIGINT AS row_count, count(genome_accession) AS genome_count,
       min(genome_accession) AS first_accession
FROM {{prefix_completions}} GROUP BY prefix

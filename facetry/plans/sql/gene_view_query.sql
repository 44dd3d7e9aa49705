SELECT id, species, genome_accession, biotype, transcript_count, publications, region, region_start,
       region_end, strand, evidence, gen_size_class
FROM {{gene_dataset}}
WHERE species = 'Harvodon regnalis' AND starts_with(genome_accession, 'GNM_0000')
  AND list_contains(taxonomy_ancestor, 'Faunalia') AND biotype IN ('protein_coding', 'lncRNA')
  AND transcript_count BETWEEN 1 AND 20
  AND region = 'chr1' AND strand = '+' AND region_start <= 900000000 AND region_end >= 100000000

SELECT id, species, genome_accession, biotype, transcript_count, publications, region, region_start,
       region_end, strand, evidence, gen_size_class
FROM {{gene_dataset}}
WHERE region = 'chr1' AND region_start <= 700000000 AND region_end >= 400000000

SELECT id, species, genome_accession, biotype, transcript_count, publications, region, region_start,
       region_end, strand, evidence, gen_size_class,
       'https://records.example.org/gene/' || id AS id_href,
       'https://records.example.org/genome/' || genome_accession || '?focus=' || genome_accession
           AS genome_accession_href,
       ['https://papers.example.org/ref/' || piece
        FOR piece IN string_split(publications, ';') IF piece <> ''] AS publications_href,
       CASE WHEN contains(evidence, '|') THEN substr(evidence, strpos(evidence, '|') + 1) END
           AS evidence_href
FROM {{gene_dataset}}

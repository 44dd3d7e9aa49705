SELECT test_id, biosample_id, p.species, p.antibiotic_name, resistance_phenotype, collection_year,
       country, id, g.assembly_id, amr_element_symbol, region, region_start, region_end, strand,
       gen_measurement, p.gen_antibiotic_ontology, gen_evidence_accession
FROM {{phenotype_dataset}} p JOIN {{genotype_dataset}} g USING (biosample_id, antibiotic_ontology)

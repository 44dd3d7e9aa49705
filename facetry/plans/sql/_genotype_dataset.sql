SELECT *,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology,
       concat_ws('|', evidence_accession, evidence_link) AS gen_evidence_accession,
       'Annotation|https://files.example.org/genomes/' || CASE
           WHEN assembly_id IS NULL THEN ''
           WHEN assembly_id LIKE 'ERZ%' THEN format('{}/{}/{}/{}',
               left(assembly_id, 3), substr(assembly_id, 4, 3), substr(assembly_id, 7, 3), assembly_id)
           ELSE format('{}/{}/{}/{}',
               left(assembly_id, 3), substr(assembly_id, 5, 3), substr(assembly_id, 8, 3), assembly_id)
       END AS gen_annotation_link
FROM genotypes

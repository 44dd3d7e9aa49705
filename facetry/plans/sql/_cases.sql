SELECT biosample_id, antibiotic_ontology, min(resistance_phenotype) = 'resistant' AS resistant,
       EXISTS (SELECT 1 FROM genotypes g WHERE g.biosample_id = p.biosample_id
               AND g.antibiotic_ontology = p.antibiotic_ontology) AS detected
FROM phenotypes p
WHERE resistance_phenotype IN ('resistant', 'susceptible') AND antibiotic_ontology IS NOT NULL
  AND biosample_id IN (SELECT biosample_id FROM genotypes)
GROUP BY biosample_id, antibiotic_ontology
HAVING count(DISTINCT resistance_phenotype) = 1

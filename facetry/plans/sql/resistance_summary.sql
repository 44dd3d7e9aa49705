WITH labelled AS (
    SELECT trim(species, ' ') AS species, lower(antibiotic_name) AS antibiotic, biosample_id,
           resistance_phenotype AS outcome
    FROM phenotypes WHERE species IS NOT NULL AND antibiotic_name IS NOT NULL
)
SELECT CASE WHEN species IS NULL THEN if(antibiotic IS NULL, 'total', 'antibiotic')
            ELSE if(antibiotic IS NULL, 'species', 'pair') END AS level,
       species, antibiotic, count(*) AS tests, count(DISTINCT biosample_id) AS samples,
       count(*) FILTER (outcome = 'resistant') AS resistant,
       count(*) FILTER (outcome = 'susceptible') AS susceptible,
       resistant / nullif(resistant + susceptible, 0) AS resistant_share
FROM labelled GROUP BY CUBE (species, antibiotic) HAVING count(*) > 0

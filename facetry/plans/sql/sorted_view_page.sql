SELECT row_number() OVER (ORDER BY collection_year DESC NULLS LAST, test_id, biosample_id, species,
                                   antibiotic_name, country) AS position,
       collection_year, test_id, biosample_id, species, antibiotic_name, country,
       count(*) OVER () AS total_rows
FROM phenotypes WHERE resistance_phenotype = 'resistant'
QUALIFY position BETWEEN 101 AND 150

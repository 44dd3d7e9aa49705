WITH exported AS (
    SELECT nullif(country, '') AS country, collection_year,
           nullif(antibiotic_name, '') AS antibiotic_name,
           nullif(resistance_phenotype, '') AS resistance_phenotype,
           nullif(gen_measurement, '') AS gen_measurement
    FROM {{phenotype_dataset}} WHERE collection_year BETWEEN 2010 AND 2024
)
SELECT row_number() OVER (ORDER BY country, collection_year, antibiotic_name, resistance_phenotype,
                                   gen_measurement) AS position, *
FROM exported

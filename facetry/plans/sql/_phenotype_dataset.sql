SELECT *,
       trim(concat(measurement_sign, ' ', measurement, ' ', measurement_units), ' ')
           AS gen_measurement,
       concat_ws('|', antibiotic_ontology, antibiotic_ontology_link) AS gen_antibiotic_ontology
FROM phenotypes

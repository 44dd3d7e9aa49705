WITH cells AS (
    SELECT *, unnest(['antibiotic_name', 'species', 'genus', 'resistance_phenotype',
                      'isolation_source_category', 'laboratory_typing_method', 'collection_year',
                      'geographical_subregion', 'country']) AS facet,
              unnest([antibiotic_name, species, genus, resistance_phenotype,
                      isolation_source_category, laboratory_typing_method, collection_year::VARCHAR,
                      geographical_subregion, country]) AS value
    FROM (SELECT *, row_number() OVER () AS row_no FROM phenotypes)
)
SELECT *, CASE facet WHEN 'antibiotic_name' THEN lower(value)
                     WHEN 'species' THEN trim(value, ' ') ELSE value END AS label
FROM cells WHERE value IS NOT NULL

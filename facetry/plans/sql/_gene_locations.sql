SELECT * FROM {{parsed_locations}}
WHERE location IN (SELECT term FROM {{gene_terms}} WHERE filter_id = 'location')

SELECT location, count(id) AS row_count,
       count(*) FILTER (biotype = 'protein_coding') AS coding_count
FROM {{gene_locations}} LEFT JOIN {{location_hits}} USING (location)
GROUP BY location

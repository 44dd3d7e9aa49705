SELECT term AS location, region IS NOT NULL AS is_valid, region, start_pos, end_pos, strand,
       count(*) AS request_count
FROM {{gene_terms}} LEFT JOIN {{parsed_locations}} l ON l.location = term
WHERE filter_id = 'location'
GROUP BY term, region, start_pos, end_pos, strand

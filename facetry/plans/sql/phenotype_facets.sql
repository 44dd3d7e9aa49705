SELECT facet, value, label,
       row_number() OVER (PARTITION BY facet ORDER BY
           CASE WHEN facet = 'collection_year' THEN value::INT END, label, value) AS value_rank,
       count(*) AS row_count, count(DISTINCT biosample_id) AS sample_count
FROM {{test_facet_cells}}
GROUP BY facet, value, label

SELECT facet, value, count(*) FILTER (origin = 'phenotypes') AS phenotype_rows,
       count(*) FILTER (origin = 'genotypes') AS genotype_rows,
       if(count(DISTINCT origin) = 2, 'both', min(origin)) AS found_in,
       count(DISTINCT origin || biosample_id) - count(DISTINCT biosample_id) AS shared_samples
FROM {{shared_facet_cells}} GROUP BY facet, value

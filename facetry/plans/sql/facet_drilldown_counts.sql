WITH judged AS (
    SELECT facet, value, genus IN ('Velmobacter', 'Tessuvococcus') AS by_genus,
           resistance_phenotype = 'resistant' AS by_outcome,
           collection_year BETWEEN 2018 AND 2022 AS by_year
    FROM {{test_facet_cells}}
)
SELECT facet, value,
       count(*) FILTER ((by_genus OR facet = 'genus') AND (by_year OR facet = 'collection_year')
                        AND (by_outcome OR facet = 'resistance_phenotype')) AS row_count,
       bool_or(CASE facet WHEN 'genus' THEN by_genus WHEN 'resistance_phenotype' THEN by_outcome
                          WHEN 'collection_year' THEN by_year ELSE false END) AS selected
FROM judged GROUP BY facet, value

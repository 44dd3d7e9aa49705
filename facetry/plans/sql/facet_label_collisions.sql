WITH counts AS (
    SELECT facet, value, count(*) AS n FROM {{test_facet_cells}}
    WHERE facet IN ('antibiotic_name', 'species', 'genus', 'resistance_phenotype', 'country')
    GROUP BY facet, value
)
SELECT facet, lower(trim(value, ' ')) AS folded, list(value ORDER BY value) AS variants,
       sum(n)::BIGINT AS row_count, first(value ORDER BY n DESC, value) AS preferred
FROM counts GROUP BY facet, folded HAVING count(*) > 1

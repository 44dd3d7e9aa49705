WITH elements AS (
    SELECT id, 'taxonomy_ancestor' AS facet, unnest(list_distinct(taxonomy_ancestor)) AS value
    FROM genes
    UNION ALL
    SELECT id, 'publications', unnest(list_distinct(
        [nullif(trim(piece, ' '), '') FOR piece IN string_split(publications, ';')]))
    FROM genes
)
SELECT facet, value, count(*) AS row_count, count(DISTINCT id) AS gene_count
FROM elements WHERE value IS NOT NULL GROUP BY facet, value

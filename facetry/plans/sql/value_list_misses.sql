WITH entries AS (
    SELECT list_name, trim(entry, ' ') AS entry, count(*) AS line_count FROM value_lists
    WHERE list_name IN ('sample_panel', 'gene_watchlist') GROUP BY 1, 2
), known AS (
    SELECT 'sample_panel' AS list_name, biosample_id AS value FROM genotypes
    UNION SELECT 'gene_watchlist', id FROM genes
)
SELECT e.list_name, entry, line_count, min(value) AS case_match
FROM entries e LEFT JOIN known k ON k.list_name = e.list_name AND lower(value) = lower(entry)
WHERE entry <> ''
GROUP BY e.list_name, entry, line_count
HAVING count(*) FILTER (value = entry) = 0

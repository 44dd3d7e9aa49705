WITH variants AS (
    SELECT 'phenotypes' AS table_name, test_id::VARCHAR AS key_value, n
    FROM (SELECT *, count(*) AS n FROM phenotypes GROUP BY ALL)
    UNION ALL SELECT 'genotypes', id, n FROM (SELECT *, count(*) AS n FROM genotypes GROUP BY ALL)
    UNION ALL SELECT 'genes', id, n FROM (SELECT *, count(*) AS n FROM genes GROUP BY ALL)
)
SELECT table_name, key_value, sum(n)::BIGINT AS row_count, count(*) AS variant_count
FROM variants GROUP BY table_name, key_value HAVING row_count > 1

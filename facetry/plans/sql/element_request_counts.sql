WITH requests AS (SELECT * FROM filter_requests WHERE view_id = 'genotypes'),
profiles AS (SELECT antibiotic_name, species, genus, count(*) AS n FROM genotypes GROUP BY ALL),
judged AS (
    SELECT request_id, n, bool_and(CASE filter_id
               WHEN 'antibiotic_name' THEN list_contains(terms, antibiotic_name)
               WHEN 'species' THEN list_contains(terms, species)
               WHEN 'genus' THEN list_contains(terms, genus)
               ELSE true END IS TRUE) AS matches
    FROM requests, profiles
    GROUP BY request_id, antibiotic_name, species, genus, n
)
SELECT request_id, coalesce(sum(n) FILTER (matches), 0)::BIGINT AS row_count
FROM (SELECT DISTINCT request_id FROM requests) LEFT JOIN judged USING (request_id)
GROUP BY request_id

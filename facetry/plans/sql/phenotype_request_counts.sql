WITH conditions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS condition_no,
           count(*) OVER (PARTITION BY request_id) AS condition_count
    FROM filter_requests
    WHERE view_id = 'phenotypes' AND filter_id IN (
        'antibiotic_name', 'species', 'genus', 'resistance_phenotype', 'isolation_source_category',
        'laboratory_typing_method', 'collection_year', 'geographical_subregion', 'country')
), complete AS (
    SELECT request_id
    FROM (SELECT *, filter_id AS facet, unnest(list_distinct(terms)) AS value FROM conditions)
    JOIN {{test_facet_cells}} USING (facet, value)
    GROUP BY request_id, row_no, condition_count HAVING count(*) = condition_count
), requests AS (
    SELECT request_id, count(DISTINCT c.filter_id)::INT AS facet_count
    FROM (SELECT DISTINCT request_id FROM filter_requests WHERE view_id = 'phenotypes')
    LEFT JOIN conditions c USING (request_id) GROUP BY request_id
)
SELECT *, if(facet_count > 0, (SELECT count(*) FROM complete c WHERE c.request_id = r.request_id),
             (SELECT count(*) FROM phenotypes)) AS row_count
FROM requests r

-- Every distinct term of the log that is a valid location.
WITH split AS (
    SELECT term, regexp_extract(term, '^([^:]+):([0-9]+)-([0-9]+):?([+-])?', ['r', 's', 'e', 'd']) AS p
    FROM (SELECT DISTINCT unnest(terms) AS term FROM filter_requests)
)
SELECT term AS location, p.r AS region, try_cast(p.s AS BIGINT) AS start_pos,
       try_cast(p.e AS BIGINT) AS end_pos, nullif(p.d, '') AS strand
FROM split WHERE start_pos IS NOT NULL AND end_pos IS NOT NULL

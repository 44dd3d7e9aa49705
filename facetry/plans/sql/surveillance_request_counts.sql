WITH requests AS (
    SELECT request_id, filter_id, terms,
           if(isnan(low) IS FALSE, low, '-inf'::DOUBLE) AS low,
           if(isnan(high) IS FALSE, high, 'inf'::DOUBLE) AS high
    FROM view_requests WHERE view_id = 'surveillance'
), profiles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           iso_country_code, geographical_subregion, antibiotic_name, collection_year,
           if(regexp_full_match(measurement, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              try_cast(measurement AS DOUBLE), NULL) AS number
    FROM phenotypes
), judged AS (
    SELECT request_id, bool_and(CASE filter_id
               WHEN 'years' THEN collection_year BETWEEN low AND high
               WHEN 'measurement' THEN isfinite(number) AND number BETWEEN low AND high
               WHEN 'country_code' THEN list_contains(terms, iso_country_code)
               WHEN 'geographical_subregion' THEN list_contains(terms, geographical_subregion)
               WHEN 'antibiotic_name' THEN list_contains(terms, antibiotic_name)
               ELSE true END IS TRUE) AS matches
    FROM requests, profiles
    GROUP BY request_id, row_no
)
SELECT request_id, count(*) FILTER (matches) AS row_count
FROM (SELECT DISTINCT request_id FROM requests) LEFT JOIN judged USING (request_id)
GROUP BY request_id

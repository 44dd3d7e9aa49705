-- The filters and sortable columns of both views are spelt out as they are configured.
WITH conditions AS MATERIALIZED (
    SELECT view_id, request_id, filter_id, terms,
           [regexp_extract(term, '^([^:]+):([0-9]+)-([0-9]+)', ['r', 's', 'e']) FOR term IN terms] AS spans,
           if(isnan(low) IS FALSE, low, '-inf'::DOUBLE) AS low,
           if(isnan(high) IS FALSE, high, 'inf'::DOUBLE) AS high,
           min(sort_column) OVER (PARTITION BY view_id, request_id) AS sort
    FROM view_requests WHERE view_id IN ('element_map', 'gene_review')
), matches AS (
    SELECT view_id, request_id, row_no, id,
           CASE sort WHEN 'region_start' THEN region_start WHEN 'region_end' THEN region_end
                     WHEN '_bin' THEN _bin END AS by_number,
           CASE sort WHEN 'region' THEN region WHEN 'strand' THEN strand
                     WHEN 'amr_element_symbol' THEN amr_element_symbol END AS by_text
    FROM conditions, (SELECT *, row_number() OVER () AS row_no FROM genotypes)
    WHERE view_id = 'element_map'
    GROUP BY ALL
    HAVING bool_and(CASE filter_id
        WHEN 'span' THEN list_bool_or([p.r = region AND region_start <= try_cast(p.e AS BIGINT)
                                       AND region_end >= try_cast(p.s AS BIGINT) FOR p IN spans])
        WHEN 'element_type' THEN list_contains(terms, element_type)
        WHEN 'element' THEN list_contains(terms, amr_element_symbol)
        WHEN 'symbol_search' THEN false
        ELSE true END IS TRUE)
    UNION ALL
    SELECT view_id, request_id, row_no, id,
           CASE sort WHEN 'gen_length' THEN gen_length END,
           CASE sort WHEN 'gen_size_class' THEN gen_size_class
                     WHEN 'gen_review_flag' THEN gen_review_flag END
    FROM conditions, (SELECT *, row_number() OVER () AS row_no FROM {{gene_dataset}})
    WHERE view_id = 'gene_review'
    GROUP BY ALL
    HAVING bool_and(CASE filter_id
        WHEN 'length' THEN gen_length BETWEEN low AND high
        WHEN 'size_class' THEN list_contains(terms, gen_size_class)
        WHEN 'transcripts' THEN list_contains(terms, transcript_count::VARCHAR)
        WHEN 'gen_review_flag' THEN list_contains(terms, gen_review_flag)
        ELSE true END IS TRUE)
), pages AS (
    SELECT view_id, request_id, id, count(*) OVER request AS total_rows,
           row_number() OVER (request ORDER BY by_number NULLS LAST, by_text NULLS LAST, id) AS position
    FROM matches WINDOW request AS (PARTITION BY view_id, request_id)
    QUALIFY position <= 50
)
SELECT view_id, request_id, coalesce(position, 0)::INT AS position, id,
       coalesce(total_rows, 0) AS total_rows
FROM (SELECT DISTINCT view_id, request_id FROM conditions) LEFT JOIN pages USING (view_id, request_id)

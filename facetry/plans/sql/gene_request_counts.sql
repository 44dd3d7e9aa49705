WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM genes),
conditions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS condition_no,
           count(*) OVER (PARTITION BY request_id) AS condition_count
    FROM filter_requests
    WHERE view_id = 'genes' AND filter_id IN ('id', 'biotype', 'species_search', 'accession_search',
                                              'taxonomy_ancestor', 'location', 'transcript_count')
), terms AS (
    SELECT condition_no, filter_id, unnest(terms) AS term FROM conditions
), matches AS (
    SELECT condition_no, row_no FROM terms JOIN numbered ON id = term WHERE filter_id = 'id'
    UNION SELECT condition_no, row_no FROM terms JOIN numbered ON biotype = term
    WHERE filter_id = 'biotype'
    UNION SELECT condition_no, row_no FROM terms JOIN numbered ON species = term
    WHERE filter_id = 'species_search'
    UNION SELECT condition_no, row_no FROM terms JOIN numbered ON starts_with(genome_accession, term)
    WHERE filter_id = 'accession_search'
    UNION SELECT condition_no, row_no FROM terms JOIN numbered ON list_contains(taxonomy_ancestor, term)
    WHERE filter_id = 'taxonomy_ancestor'
    UNION SELECT condition_no, row_no
    FROM terms JOIN {{parsed_locations}} l ON location = term JOIN numbered g USING (region)
    WHERE filter_id = 'location' AND region_start <= end_pos AND region_end >= start_pos
      AND (l.strand IS NULL OR l.strand = g.strand)
    UNION SELECT condition_no, row_no FROM conditions JOIN numbered ON transcript_count
        BETWEEN if(isnan(low) IS FALSE, low, '-inf'::DOUBLE)
            AND if(isnan(high) IS FALSE, high, 'inf'::DOUBLE)
    WHERE filter_id = 'transcript_count'
), complete AS (
    SELECT request_id FROM matches JOIN conditions USING (condition_no)
    GROUP BY request_id, row_no, condition_count HAVING count(*) = condition_count
)
SELECT request_id, if(request_id IN (SELECT request_id FROM conditions),
                      (SELECT count(*) FROM complete c WHERE c.request_id = r.request_id),
                      (SELECT count(*) FROM genes)) AS row_count
FROM (SELECT DISTINCT request_id FROM filter_requests WHERE view_id = 'genes') r

WITH ranges AS (
    SELECT if(isnan(low), NULL, low) AS low, if(isnan(high), NULL, high) AS high,
           count(DISTINCT request_id) AS request_count
    FROM filter_requests WHERE view_id = 'genes' AND filter_id = 'transcript_count' GROUP BY 1, 2
)
SELECT low, high, request_count, count(id) AS row_count
FROM ranges LEFT JOIN genes
    ON transcript_count BETWEEN coalesce(low, '-inf'::DOUBLE) AND coalesce(high, 'inf'::DOUBLE)
GROUP BY low, high, request_count

SELECT DISTINCT * FROM (
    SELECT request_id, filter_id, unnest(terms) AS term FROM filter_requests WHERE view_id = 'genes'
) WHERE term IS NOT NULL

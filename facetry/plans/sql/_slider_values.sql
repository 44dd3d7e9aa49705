SELECT * FROM (
    SELECT 'transcript_count' AS measure, transcript_count::BIGINT AS value FROM genes
    UNION ALL SELECT 'length', region_end - region_start + 1 FROM genes
    UNION ALL SELECT 'collection_year', collection_year FROM phenotypes
) WHERE value IS NOT NULL

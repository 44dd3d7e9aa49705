-- SQL cannot evaluate the configured label expressions, so they are written out here.
WITH pairs AS (
    SELECT DISTINCT view_id, filter_id, cell AS value, CASE
               WHEN filter_labels LIKE 'lower(%' THEN lower(cell)
               WHEN filter_labels LIKE 'upper(%' THEN upper(cell)
               WHEN filter_labels LIKE 'trim(%' THEN trim(cell, ' ')
               ELSE cell END AS label,
           CASE WHEN target IN ('collection_year', 'transcript_count') THEN cell::BIGINT END AS size
    FROM {{view_filters}} f JOIN {{dataset_cells}} c ON c.source = f.source AND column_name = target
    WHERE filter_type = 'select_list' AND filter_id <> 'country_code'
    UNION
    SELECT 'surveillance', 'country_code', iso_country_code, country, NULL
    FROM phenotypes WHERE iso_country_code IS NOT NULL
)
SELECT view_id, filter_id,
       row_number() OVER (PARTITION BY view_id, filter_id ORDER BY size, label NULLS LAST, value)
           AS value_rank,
       value, coalesce(label, 'None') AS label
FROM pairs

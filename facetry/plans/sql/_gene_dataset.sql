SELECT *,
       region_end - region_start + 1 AS gen_length,
       CASE WHEN gen_length >= 100000 THEN 'long'
            WHEN gen_length >= 2000 THEN 'medium'
            WHEN gen_length >= 1 THEN 'short' END AS gen_size_class,
       CASE WHEN region_start < 0 THEN 'negative start' END AS gen_review_flag
FROM genes

WITH levels AS (
    SELECT location, greatest(start_pos - 1, 0) AS s, end_pos - 1 AS e, unnest(range(11)) AS level,
           unnest([17, 20, 23, 26, 29, 17, 20, 23, 26, 29, 32]) AS shift,
           unnest([585, 73, 9, 1, 0, 9362, 5266, 4754, 4690, 4682, 4681]) AS first_of_level
    FROM {{gene_locations}}
), capped AS (
    SELECT *, least(e, (1::BIGINT << if(level < 5, 29, 32)) - 1) AS capped_e FROM levels
)
SELECT location, if(level < 5, 'standard', 'extended') AS family, shift,
       (first_of_level + (s >> shift))::INT AS first_bin,
       (first_of_level + (capped_e >> shift))::INT AS last_bin
FROM capped WHERE s <= capped_e

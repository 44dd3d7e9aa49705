WITH fitted AS (
    SELECT *, [k FOR k IN range(6)
               IF (region_start - 1) >> (17 + 3 * k) = (region_end - 1) >> (17 + 3 * k)][1] AS level
    FROM genes
)
SELECT id, region_start, region_end, _bin AS stored_bin,
       CASE WHEN region_start BETWEEN 1 AND region_end AND region_end <= 4294967296 THEN
           ((region_start - 1) >> (17 + 3 * level)) + if(region_end <= 536870912,
               [585, 73, 9, 1, 0][level + 1], 4681 + [4681, 585, 73, 9, 1, 0][level + 1])
       END::INT AS correct_bin
FROM fitted WHERE stored_bin IS DISTINCT FROM correct_bin

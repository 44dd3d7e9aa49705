WITH usable AS (
    SELECT * FROM genes WHERE region IS NOT NULL AND region_start <= region_end
), starts AS (
    SELECT DISTINCT region, region_start AS locus_start FROM usable a
    WHERE NOT EXISTS (SELECT 1 FROM usable b WHERE b.region = a.region
                      AND b.region_start < a.region_start AND b.region_end >= a.region_start)
)
SELECT s.region, locus_start, max(region_end) AS locus_end, count(*) AS row_count,
       count(DISTINCT id) AS gene_count
FROM usable g ASOF JOIN starts s ON g.region = s.region AND g.region_start >= s.locus_start
GROUP BY s.region, locus_start

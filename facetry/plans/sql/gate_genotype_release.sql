WITH judged AS (
    SELECT id, biosample_id, [
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id' END,
        CASE WHEN region IS NULL OR region_start IS NULL OR region_end IS NULL
             THEN 'missing_location' END,
        CASE WHEN biosample_id IS NULL THEN 'missing_sample' END,
        CASE WHEN region_start > region_end THEN 'reversed_location' END,
        CASE WHEN taxon_id IS NOT NULL AND taxon_id NOT IN (SELECT taxon_id FROM taxa)
             THEN 'unknown_taxon' END] AS outcomes
    FROM genotypes
)
SELECT id, biosample_id, [rule FOR rule IN outcomes IF rule IS NOT NULL] AS reasons
FROM judged WHERE len(reasons) > 0

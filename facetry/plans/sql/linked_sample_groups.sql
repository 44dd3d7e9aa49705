WITH RECURSIVE held AS (
    SELECT biosample_id, 'assembly ' || nullif(assembly_id, '') AS link FROM phenotypes
    UNION SELECT biosample_id, 'reads ' || nullif(sra_accession, '') FROM phenotypes
), edges AS (
    SELECT DISTINCT a.biosample_id AS here, b.biosample_id AS there FROM held a JOIN held b USING (link)
), reached(origin, biosample_id) AS (
    SELECT DISTINCT biosample_id, biosample_id FROM held WHERE biosample_id IS NOT NULL
    UNION SELECT origin, there FROM reached JOIN edges ON here = biosample_id WHERE origin < there
)
SELECT biosample_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY biosample_id

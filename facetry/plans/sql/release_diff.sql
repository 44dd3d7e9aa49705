WITH early AS (SELECT * FROM phenotype_changes WHERE epoch(changed_at) < epoch(DATE '2025-01-01')),
old AS (
    WITH phenotype_changes AS (FROM early)
    SELECT * EXCLUDE (change_id, changed_at) FROM {{changed_tests}}
),
new AS (SELECT * EXCLUDE (change_id, changed_at) FROM {{changed_tests}}),
counted AS (
    SELECT test_id, (SELECT count(*) FROM old WHERE old.test_id = d.test_id) AS old_rows,
           (SELECT count(*) FROM new WHERE new.test_id = d.test_id) AS new_rows
    FROM (SELECT DISTINCT test_id
          FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))) d
)
SELECT test_id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                     ELSE 'changed' END AS change_kind, old_rows, new_rows
FROM counted

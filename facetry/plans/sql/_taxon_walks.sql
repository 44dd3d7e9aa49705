WITH RECURSIVE walks(taxon_id, path, names, last_id, next_id) AS (
    SELECT taxon_id, [taxon_id], []::VARCHAR[], taxon_id, parent_id FROM taxa
    UNION ALL
    SELECT w.taxon_id, list_append(path, t.taxon_id), list_prepend(t.taxon_name, names),
           t.taxon_id, t.parent_id
    FROM walks w JOIN taxa t ON t.taxon_id = next_id WHERE NOT list_contains(path, next_id)
)
SELECT * FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY taxon_id)

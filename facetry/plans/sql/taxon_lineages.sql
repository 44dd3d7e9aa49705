SELECT taxon_id, (len(path) - 1)::INT AS depth,
       [name FOR name IN names IF name IS NOT NULL] AS taxonomy_ancestor,
       CASE WHEN next_id IS NULL OR next_id = last_id THEN 'rooted'
            WHEN list_contains(path, next_id) THEN 'cyclic' ELSE 'broken' END AS status,
       (SELECT count(*) FROM genotypes g WHERE g.taxon_id = w.taxon_id) AS element_rows
FROM {{taxon_walks}} w

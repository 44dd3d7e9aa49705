SELECT t.taxon_id, taxon_name, count(id) FILTER (below = t.taxon_id) AS direct_rows,
       count(id) AS subtree_rows, count(DISTINCT biosample_id) AS subtree_samples
FROM taxa t
JOIN (SELECT taxon_id AS below, unnest(path) AS above FROM {{taxon_walks}}) ON above = t.taxon_id
LEFT JOIN genotypes g ON g.taxon_id = below
GROUP BY t.taxon_id, taxon_name

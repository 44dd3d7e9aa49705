SELECT location, g.*
FROM {{gene_locations}} l JOIN genes g USING (region)
WHERE region_start <= end_pos AND region_end >= start_pos
  AND (l.strand IS NULL OR l.strand = g.strand)

SELECT e.id AS element_id, g.id AS gene_id, region,
       least(e.region_end, g.region_end) - greatest(e.region_start, g.region_start) + 1
           AS overlap_length,
       CASE WHEN e.strand IN ('+', '-') AND g.strand IN ('+', '-') THEN e.strand = g.strand END
           AS same_strand
FROM genotypes e JOIN genes g USING (region)
WHERE e.region_start <= e.region_end AND g.region_start <= g.region_end
  AND e.region_start <= g.region_end AND g.region_start <= e.region_end

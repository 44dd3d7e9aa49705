SELECT facet, value, count(*) AS row_count
FROM (UNPIVOT genotypes ON amr_element_symbol, organism, biosample_id, assembly_id
      INTO NAME facet VALUE value)
GROUP BY facet, value

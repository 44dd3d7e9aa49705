WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY facet ORDER BY row_count DESC, value) AS place
    FROM {{long_facet_counts}}
)
SELECT facet, least(place, 61)::INT AS value_rank, min(value) FILTER (place <= 60) AS value,
       sum(row_count)::BIGINT AS row_count, count(*) AS value_count
FROM ranked GROUP BY facet, value_rank

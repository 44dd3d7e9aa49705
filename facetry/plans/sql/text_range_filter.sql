SELECT test_id, antibiotic_name, measurement, measurement_units,
       try_cast(measurement AS DOUBLE) AS amount
FROM phenotypes
WHERE regexp_full_match(trim(measurement, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND amount BETWEEN 0.5 AND 16

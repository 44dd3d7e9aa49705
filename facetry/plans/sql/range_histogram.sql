WITH placed AS (
    SELECT measure, value, ((20 * (value::HUGEINT - min(value) OVER whole))
                            // (max(value) OVER whole - min(value) OVER whole + 1))::INT AS bucket
    FROM {{slider_values}} WINDOW whole AS (PARTITION BY measure)
), buckets AS (
    SELECT measure, unnest(range(20))::INT AS bucket FROM (SELECT DISTINCT measure FROM placed)
)
SELECT measure, bucket, count(value) AS row_count, min(value) AS min_value, max(value) AS max_value
FROM buckets LEFT JOIN placed USING (measure, bucket) GROUP BY measure, bucket

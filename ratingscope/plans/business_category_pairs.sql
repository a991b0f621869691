-- Normalised category labels of each business's first record.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories, stars, latitude, longitude,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
),
pairs AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS p FROM first_b WHERE categories IS NOT NULL))
  WHERE category <> ''
)
SELECT business_id, category FROM pairs

-- The first record (by name, city, state, categories, stars; NULLs first) of each business_id, with its record count.
SELECT business_id, name, city, state, categories, stars, records FROM (
  SELECT business_id, name, city, state, categories, stars,
         row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                            state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn,
         CAST(count(*) OVER (PARTITION BY business_id) AS BIGINT) AS records
  FROM business WHERE business_id IS NOT NULL) WHERE rn = 1

-- Mean coordinates of located businesses per (state, city).
WITH first_l AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories, stars, latitude, longitude,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
),
city AS (
  SELECT state, city, count(*) AS businesses, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS located,
         avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS latitude, avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS longitude
  FROM first_l WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
)
SELECT state, city, CAST(businesses AS BIGINT) AS businesses, CAST(located AS BIGINT) AS located, latitude, longitude
FROM city

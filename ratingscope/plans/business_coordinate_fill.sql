-- Every business's coordinates, filled from its city's mean when missing or both zero.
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
SELECT f.business_id,
       CASE WHEN NOT (f.latitude IS NOT NULL AND f.longitude IS NOT NULL AND NOT (f.latitude = 0 AND f.longitude = 0)) AND c.latitude IS NOT NULL THEN c.latitude ELSE f.latitude END AS latitude,
       CASE WHEN NOT (f.latitude IS NOT NULL AND f.longitude IS NOT NULL AND NOT (f.latitude = 0 AND f.longitude = 0)) AND c.latitude IS NOT NULL THEN c.longitude ELSE f.longitude END AS longitude,
       coalesce(NOT (f.latitude IS NOT NULL AND f.longitude IS NOT NULL AND NOT (f.latitude = 0 AND f.longitude = 0)) AND c.latitude IS NOT NULL, false) AS filled
FROM first_l f LEFT JOIN city c ON f.state = c.state AND f.city = c.city

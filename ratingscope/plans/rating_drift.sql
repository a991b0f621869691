-- Listed stars of the first record against the mean valid review rating.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories, stars, latitude, longitude,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
),
r AS (
  SELECT business_id, count(*) AS n, avg(stars) AS m FROM review
  WHERE stars IS NOT NULL AND NOT isnan(stars) GROUP BY business_id
)
SELECT f.business_id, f.stars AS listed_stars, CAST(coalesce(r.n, 0) AS BIGINT) AS review_n, r.m AS review_mean,
       r.m - f.stars AS drift
FROM first_b f LEFT JOIN r ON f.business_id = r.business_id

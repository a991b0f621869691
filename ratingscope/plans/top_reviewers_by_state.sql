-- The three users with the most good reviews of each state's known businesses.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories, stars, latitude, longitude,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
),
g AS (
  SELECT f.state, r.user_id, CAST(count(*) AS BIGINT) AS good_reviews
  FROM review r JOIN first_b f ON r.business_id = f.business_id
  WHERE r.stars IS NOT NULL AND NOT isnan(r.stars) AND r.stars >= 4 AND r.user_id IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
  GROUP BY f.state, r.user_id
)
SELECT state, rank, user_id, good_reviews FROM (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY good_reviews DESC, user_id) AS INT) AS rank FROM g) WHERE rank <= 3

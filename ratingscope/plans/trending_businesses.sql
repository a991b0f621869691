-- Top two businesses per state by good reviews, check-in pieces and tips dated in 2017; ties by business_id.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, state,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IS NOT NULL GROUP BY business_id
), events AS (
  SELECT business_id, date AS d FROM review WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4
  UNION ALL SELECT business_id, date FROM tip
  UNION ALL SELECT business_id, unnest(string_split(date, ', ')) FROM c WHERE date IS NOT NULL
), scores AS (
  SELECT business_id, count(*) AS score FROM events
  WHERE year(CASE WHEN regexp_full_match(trim(d), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                  THEN try_strptime(trim(d), '%Y-%m-%d %H:%M:%S') END) = 2017
  GROUP BY business_id
), ranked AS (
  SELECT f.state, f.business_id, f.name AS business_name, coalesce(s.score, 0) AS score,
         row_number() OVER (PARTITION BY f.state ORDER BY coalesce(s.score, 0) DESC, f.business_id) AS rn
  FROM first_b f LEFT JOIN scores s ON f.business_id = s.business_id
)
SELECT state, business_id, business_name, CAST(score AS BIGINT) AS good_experience_count_2017
FROM ranked WHERE rn <= 2

-- Top two restaurant, food or nightlife businesses per state by 2017 good experiences.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories, stars, latitude, longitude,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
),
fc AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
  GROUP BY business_id
),
ev AS (
  SELECT business_id, year(CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END) AS y, 1 AS r, 0 AS c, 0 AS t FROM review WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4
  UNION ALL SELECT business_id, year(CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END), 0, 0, 1 FROM tip
  UNION ALL SELECT business_id, year(CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END), 0, 1, 0
    FROM (SELECT business_id, unnest(string_split(date, ', ')) AS p FROM fc WHERE date IS NOT NULL)
),
rfn AS (
  SELECT business_id,
         bool_or(lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('restaurants', 'food', 'nightlife')) AS flag
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS p FROM first_b WHERE categories IS NOT NULL)
  GROUP BY business_id
),
scores AS (
  SELECT business_id, sum(r + c + t) AS score FROM ev WHERE y = 2017 GROUP BY business_id
),
cand AS (
  SELECT f.state, f.business_id, f.name AS business_name, CAST(coalesce(s.score, 0) AS BIGINT) AS score
  FROM first_b f JOIN rfn ON f.business_id = rfn.business_id AND rfn.flag
  LEFT JOIN scores s ON f.business_id = s.business_id
)
SELECT state, business_id, business_name, score AS good_experience_count_2017 FROM (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY score DESC, business_id) AS INT) AS rank FROM cand) WHERE rank <= 2

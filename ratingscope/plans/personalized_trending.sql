-- Per user, the two best 2017 businesses of the user's strongest category.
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
pairs AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS p FROM first_b WHERE categories IS NOT NULL))
  WHERE category <> ''
),
rows_ AS (
  SELECT user_id, business_id, 1 AS r, CASE WHEN stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4 THEN 1 ELSE 0 END AS g, 0 AS t, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts FROM review
  UNION ALL SELECT user_id, business_id, 0, 0, 1, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END FROM tip
), ubi AS (
  SELECT user_id, business_id, CAST(sum(r) AS BIGINT) AS reviews, CAST(sum(g) AS BIGINT) AS good_reviews,
         CAST(sum(t) AS BIGINT) AS tips, max(ts) AS last_activity
  FROM rows_ WHERE user_id IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
    AND business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
  GROUP BY user_id, business_id
),
raw AS (
  SELECT u.user_id, p.category, sum(u.reviews + u.tips) AS raw FROM ubi u JOIN pairs p USING (business_id)
  GROUP BY u.user_id, p.category
), vec AS (
  SELECT user_id, category, CAST(raw AS DOUBLE) / sum(raw) OVER (PARTITION BY user_id) AS weight FROM raw
),
scores AS (
  SELECT business_id, sum(r + c + t) AS score FROM ev WHERE y = 2017 GROUP BY business_id
),
top_cat AS (
  SELECT user_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, category) AS rn FROM vec) WHERE rn = 1
), cand AS (
  SELECT tc.user_id, tc.category, p.business_id, CAST(coalesce(s.score, 0) AS BIGINT) AS score
  FROM top_cat tc JOIN pairs p ON tc.category = p.category LEFT JOIN scores s ON p.business_id = s.business_id
)
SELECT user_id, category, rank, business_id, score FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS INT) AS rank FROM cand) WHERE rank <= 2

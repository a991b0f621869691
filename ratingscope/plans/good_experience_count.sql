-- Every known business with its 2017 good reviews, check-in pieces and tips, and their sum (0 when idle).
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, state,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IS NOT NULL GROUP BY business_id
), ev AS (
  SELECT business_id, date AS d, 1 AS r, 0 AS ci, 0 AS t FROM review
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4
  UNION ALL SELECT business_id, date, 0, 0, 1 FROM tip
  UNION ALL SELECT business_id, unnest(string_split(date, ', ')), 0, 1, 0 FROM c WHERE date IS NOT NULL
), s AS (
  SELECT business_id, sum(r) AS r, sum(ci) AS ci, sum(t) AS t FROM ev
  WHERE year(CASE WHEN regexp_full_match(trim(d), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                  THEN try_strptime(trim(d), '%Y-%m-%d %H:%M:%S') END) = 2017
  GROUP BY business_id
)
SELECT f.business_id, f.state, f.name AS business_name, CAST(2017 AS INT) AS year,
       CAST(coalesce(s.r, 0) AS BIGINT) AS good_reviews, CAST(coalesce(s.ci, 0) AS BIGINT) AS checkins,
       CAST(coalesce(s.t, 0) AS BIGINT) AS tips, CAST(coalesce(s.r + s.ci + s.t, 0) AS BIGINT) AS total
FROM first_b f LEFT JOIN s ON f.business_id = s.business_id

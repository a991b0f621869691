-- Activity counts per business using only activity dated before 2018-01-01.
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
r AS (
  SELECT business_id, count(*) AS n, count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS good FROM review
  WHERE CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2018-01-01 00:00:00' GROUP BY business_id
), t AS (SELECT business_id, count(*) AS n FROM tip WHERE CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2018-01-01 00:00:00' GROUP BY business_id),
c AS (
  SELECT business_id, count(*) AS n
  FROM (SELECT business_id, unnest(string_split(date, ', ')) AS p FROM fc WHERE date IS NOT NULL)
  WHERE CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2018-01-01 00:00:00' GROUP BY business_id
)
SELECT f.business_id, CAST(2017 AS INT) AS as_of_year, CAST(coalesce(c.n, 0) AS BIGINT) AS num_checkins,
       CAST(coalesce(t.n, 0) AS BIGINT) AS num_tips, CAST(coalesce(r.n, 0) AS BIGINT) AS num_reviews,
       CAST(coalesce(r.good, 0) AS BIGINT) AS good_review_count
FROM first_b f LEFT JOIN c ON f.business_id = c.business_id LEFT JOIN t ON f.business_id = t.business_id
LEFT JOIN r ON f.business_id = r.business_id

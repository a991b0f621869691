-- Per state and year, the three categories with the most good experiences.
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
by_year AS (
  SELECT business_id, CAST(y AS INT) AS year, CAST(sum(r) AS BIGINT) AS good_reviews,
         CAST(sum(c) AS BIGINT) AS checkins, CAST(sum(t) AS BIGINT) AS tips, CAST(sum(r + c + t) AS BIGINT) AS total
  FROM ev WHERE y IS NOT NULL AND business_id IN (SELECT business_id FROM first_b) GROUP BY business_id, y
),
pairs AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS p FROM first_b WHERE categories IS NOT NULL))
  WHERE category <> ''
),
s AS (
  SELECT f.state, b.year, p.category, CAST(sum(b.total) AS BIGINT) AS score
  FROM by_year b JOIN first_b f ON b.business_id = f.business_id JOIN pairs p ON b.business_id = p.business_id
  GROUP BY f.state, b.year, p.category HAVING sum(b.total) > 0
)
SELECT state, year, rank, category, score FROM (SELECT *, CAST(row_number() OVER (PARTITION BY state, year ORDER BY score DESC, category) AS INT) AS rank FROM s) WHERE rank <= 3

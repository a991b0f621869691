-- Parsable check-in times per state and year, with contributing businesses.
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
)
SELECT f.state, CAST(y AS INT) AS year, CAST(count(*) AS BIGINT) AS checkins,
       CAST(count(DISTINCT x.business_id) AS BIGINT) AS businesses
FROM (SELECT business_id, year(CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END) AS y
      FROM (SELECT business_id, unnest(string_split(date, ', ')) AS p FROM fc WHERE date IS NOT NULL)) x
JOIN first_b f ON x.business_id = f.business_id
WHERE y IS NOT NULL GROUP BY f.state, y

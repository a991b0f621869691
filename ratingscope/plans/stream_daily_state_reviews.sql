-- Reviews and good reviews of known businesses per state and calendar day of their parsed time.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, state,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
), x AS (
  SELECT f.state, r.stars,
         CASE WHEN regexp_full_match(trim(r.date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(trim(r.date), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM review r JOIN first_b f ON r.business_id = f.business_id
)
SELECT state, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS BIGINT) AS good_reviews
FROM x WHERE ts IS NOT NULL GROUP BY state, CAST(ts AS DATE)

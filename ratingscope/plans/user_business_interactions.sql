-- Reviews, good reviews, tips and latest activity per known (user, business) pair.
WITH rows_ AS (
  SELECT user_id, business_id, 1 AS r, CASE WHEN stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4 THEN 1 ELSE 0 END AS g, 0 AS t, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts FROM review
  UNION ALL SELECT user_id, business_id, 0, 0, 1, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END FROM tip
), ubi AS (
  SELECT user_id, business_id, CAST(sum(r) AS BIGINT) AS reviews, CAST(sum(g) AS BIGINT) AS good_reviews,
         CAST(sum(t) AS BIGINT) AS tips, max(ts) AS last_activity
  FROM rows_ WHERE user_id IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
    AND business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
  GROUP BY user_id, business_id
)
SELECT * FROM ubi

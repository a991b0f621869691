-- Tip, review and good-review counts per user_id of reviewer (NULL included; its counts are 0).
WITH keys AS (SELECT DISTINCT user_id FROM reviewer),
r AS (
  SELECT user_id, count(*) AS n,
         count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS good
  FROM review WHERE user_id IS NOT NULL GROUP BY user_id
), t AS (SELECT user_id, count(*) AS n FROM tip WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT k.user_id, CAST(coalesce(t.n, 0) AS BIGINT) AS num_tips, CAST(coalesce(r.n, 0) AS BIGINT) AS num_reviews,
       CAST(coalesce(r.good, 0) AS BIGINT) AS good_review_count
FROM keys k LEFT JOIN r ON k.user_id = r.user_id LEFT JOIN t ON k.user_id = t.user_id

-- The nested user dataset inner-joined with the user features on non-NULL user_id.
WITH ds AS (
WITH review_t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                 THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM review WHERE user_id IS NOT NULL
), tip_t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                 THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM tip WHERE user_id IS NOT NULL
), u AS (
  SELECT user_id,
         list(struct_pack(user_id := user_id, name := name, review_count := review_count,
                          average_rating := average_stars)
              ORDER BY user_id NULLS FIRST, name NULLS FIRST, review_count NULLS FIRST,
                       average_stars NULLS FIRST) AS "USER"
  FROM reviewer GROUP BY user_id
), r AS (
  SELECT user_id,
         list(struct_pack(business_id := business_id, user_id := user_id, review_id := review_id,
                          "timestamp" := ts, star_rating := stars, text := text)
              ORDER BY business_id NULLS FIRST, user_id NULLS FIRST, review_id NULLS FIRST, ts NULLS FIRST,
                       stars NULLS FIRST, text NULLS FIRST) AS "REVIEW"
  FROM review_t GROUP BY user_id
), t AS (
  SELECT user_id,
         list(struct_pack(business_id := business_id, user_id := user_id, text := text, "timestamp" := ts)
              ORDER BY business_id NULLS FIRST, user_id NULLS FIRST, text NULLS FIRST, ts NULLS FIRST) AS "TIP"
  FROM tip_t GROUP BY user_id
)
SELECT u.user_id, u."USER", r."REVIEW", t."TIP"
FROM u LEFT JOIN r ON u.user_id = r.user_id LEFT JOIN t ON u.user_id = t.user_id
), feats AS (
WITH keys AS (SELECT DISTINCT user_id FROM reviewer),
r AS (
  SELECT user_id, count(*) AS n,
         count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS good
  FROM review WHERE user_id IS NOT NULL GROUP BY user_id
), t AS (SELECT user_id, count(*) AS n FROM tip WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT k.user_id, CAST(coalesce(t.n, 0) AS BIGINT) AS num_tips, CAST(coalesce(r.n, 0) AS BIGINT) AS num_reviews,
       CAST(coalesce(r.good, 0) AS BIGINT) AS good_review_count
FROM keys k LEFT JOIN r ON k.user_id = r.user_id LEFT JOIN t ON k.user_id = t.user_id
)
SELECT ds.user_id, ds."USER", ds."REVIEW", ds."TIP", feats.num_tips, feats.num_reviews, feats.good_review_count
FROM ds JOIN feats ON ds.user_id = feats.user_id

-- The nested business dataset inner-joined with the business features on non-NULL business_id.
WITH ds AS (
WITH review_t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                 THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM review WHERE business_id IS NOT NULL
), tip_t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                 THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM tip WHERE business_id IS NOT NULL
), b AS (
  SELECT business_id,
         list(struct_pack(business_id := business_id, name := name, city := city, state := state,
                          categories := categories, star_rating := stars)
              ORDER BY business_id NULLS FIRST, name NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                       categories NULLS FIRST, stars NULLS FIRST) AS "BUSINESS"
  FROM business GROUP BY business_id
), r AS (
  SELECT business_id,
         list(struct_pack(business_id := business_id, user_id := user_id, review_id := review_id,
                          "timestamp" := ts, star_rating := stars, text := text)
              ORDER BY business_id NULLS FIRST, user_id NULLS FIRST, review_id NULLS FIRST, ts NULLS FIRST,
                       stars NULLS FIRST, text NULLS FIRST) AS "REVIEW"
  FROM review_t GROUP BY business_id
), t AS (
  SELECT business_id,
         list(struct_pack(business_id := business_id, user_id := user_id, text := text, "timestamp" := ts)
              ORDER BY business_id NULLS FIRST, user_id NULLS FIRST, text NULLS FIRST, ts NULLS FIRST) AS "TIP"
  FROM tip_t GROUP BY business_id
), c AS (
  SELECT business_id,
         list(struct_pack(business_id := business_id, timestamps := date)
              ORDER BY business_id NULLS FIRST, date NULLS FIRST) AS "CHECKIN"
  FROM checkin WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT b.business_id, b."BUSINESS", r."REVIEW", t."TIP", c."CHECKIN"
FROM b LEFT JOIN r ON b.business_id = r.business_id
       LEFT JOIN t ON b.business_id = t.business_id
       LEFT JOIN c ON b.business_id = c.business_id
), feats AS (
WITH keys AS (SELECT DISTINCT business_id FROM business),
first_b AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business) WHERE rn = 1
), r AS (
  SELECT business_id, count(*) AS n,
         count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS good
  FROM review WHERE business_id IS NOT NULL GROUP BY business_id
), t AS (SELECT business_id, count(*) AS n FROM tip WHERE business_id IS NOT NULL GROUP BY business_id),
c AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IS NOT NULL GROUP BY business_id
), rfn AS (
  SELECT business_id,
         bool_or(lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('restaurants', 'food', 'nightlife')) AS flag
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS p FROM first_b WHERE categories IS NOT NULL)
  GROUP BY business_id
)
SELECT k.business_id,
       CAST(coalesce(len(string_split(c.date, ', ')), 0) AS BIGINT) AS num_checkins,
       CAST(coalesce(t.n, 0) AS BIGINT) AS num_tips,
       CAST(coalesce(r.n, 0) AS BIGINT) AS num_reviews,
       CAST(coalesce(r.good, 0) AS BIGINT) AS good_review_count,
       f.name AS business_name, f.state, f.city,
       coalesce(rfn.flag, false) AS is_rfn
FROM keys k
LEFT JOIN first_b f ON k.business_id IS NOT DISTINCT FROM f.business_id
LEFT JOIN r ON k.business_id = r.business_id
LEFT JOIN t ON k.business_id = t.business_id
LEFT JOIN c ON k.business_id = c.business_id
LEFT JOIN rfn ON k.business_id IS NOT DISTINCT FROM rfn.business_id
)
SELECT ds.business_id, ds."BUSINESS", ds."REVIEW", ds."TIP", ds."CHECKIN", feats.num_checkins, feats.num_tips,
       feats.num_reviews, feats.good_review_count, feats.business_name, feats.state, feats.city, feats.is_rfn
FROM ds JOIN feats ON ds.business_id = feats.business_id

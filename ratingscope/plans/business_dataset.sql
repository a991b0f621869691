-- One nested row per business_id of business (NULL included), lists sorted by their fields, NULLs first.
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

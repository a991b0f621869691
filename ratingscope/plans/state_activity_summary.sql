-- Per state: businesses, restaurant-type businesses, and review, tip and check-in totals.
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
rfn AS (
  SELECT business_id,
         bool_or(lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('restaurants', 'food', 'nightlife')) AS flag
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS p FROM first_b WHERE categories IS NOT NULL)
  GROUP BY business_id
),
r AS (
  SELECT business_id, count(*) AS n, count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS good
  FROM review WHERE business_id IS NOT NULL GROUP BY business_id
), t AS (SELECT business_id, count(*) AS n FROM tip WHERE business_id IS NOT NULL GROUP BY business_id),
feats AS (
  SELECT f.business_id, CAST(coalesce(len(string_split(fc.date, ', ')), 0) AS BIGINT) AS num_checkins,
         CAST(coalesce(t.n, 0) AS BIGINT) AS num_tips, CAST(coalesce(r.n, 0) AS BIGINT) AS num_reviews,
         CAST(coalesce(r.good, 0) AS BIGINT) AS good_review_count, f.name AS business_name, f.state, f.city,
         coalesce(rfn.flag, false) AS is_rfn
  FROM first_b f LEFT JOIN fc ON f.business_id = fc.business_id LEFT JOIN t ON f.business_id = t.business_id
  LEFT JOIN r ON f.business_id = r.business_id LEFT JOIN rfn ON f.business_id = rfn.business_id
)
SELECT state, CAST(count(*) AS BIGINT) AS businesses, CAST(count(*) FILTER (WHERE is_rfn) AS BIGINT) AS rfn_businesses,
       CAST(sum(num_reviews) AS BIGINT) AS reviews, CAST(sum(good_review_count) AS BIGINT) AS good_reviews,
       CAST(sum(num_tips) AS BIGINT) AS tips, CAST(sum(num_checkins) AS BIGINT) AS checkins
FROM feats GROUP BY state

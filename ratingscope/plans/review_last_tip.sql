-- Each review with the latest tip of its business strictly before it.
WITH r AS (
  SELECT row_number() OVER () AS n, review_id, business_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS review_time FROM review
), t AS (
  SELECT DISTINCT business_id, text, user_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS tip_time FROM tip
), pairs AS (
  SELECT r.n, t.tip_time, t.user_id, t.text,
         row_number() OVER (PARTITION BY r.n ORDER BY t.tip_time DESC, t.text DESC NULLS LAST, t.user_id DESC NULLS LAST) AS place
  FROM r JOIN t ON t.business_id = r.business_id AND t.tip_time < r.review_time
)
SELECT r.review_id, r.business_id, r.review_time, p.tip_time, p.user_id AS tip_user_id, p.text AS tip_text
FROM r LEFT JOIN pairs p ON p.n = r.n AND p.place = 1

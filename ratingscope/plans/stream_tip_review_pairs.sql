-- Each tip with the same user's reviews of the same business at most 24 hours apart; tips without one keep a row.
WITH t AS (
  SELECT user_id, business_id, text AS tip_text, try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S') AS tip_time FROM tip
), r AS (
  SELECT user_id, business_id, review_id, try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S') AS review_time FROM review
)
SELECT t.user_id, t.business_id, tip_text, tip_time, review_id, review_time
FROM t LEFT JOIN r ON t.user_id = r.user_id AND t.business_id = r.business_id
  AND review_time BETWEEN tip_time - INTERVAL 24 HOURS AND tip_time + INTERVAL 24 HOURS
WHERE t.user_id IS NOT NULL AND t.business_id IS NOT NULL AND tip_time IS NOT NULL

-- Each review with the check-ins of its business in the 24 hours up to it.
WITH times AS (
WITH fc AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
  GROUP BY business_id
)
SELECT business_id, CAST(position AS INT) AS position, piece, CASE WHEN regexp_full_match(trim(piece), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(piece), '%Y-%m-%d %H:%M:%S') END AS checkin_time FROM (
  SELECT business_id, unnest(range(1, len(parts) + 1)) AS position, unnest(parts) AS piece
  FROM (SELECT business_id, string_split(date, ', ') AS parts FROM fc WHERE date IS NOT NULL))
), r AS (
  SELECT row_number() OVER () AS n, review_id, business_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS review_time FROM review
), found AS (
  SELECT r.n, count(*) AS checkins
  FROM r JOIN times t ON t.business_id = r.business_id
       AND t.checkin_time BETWEEN r.review_time - INTERVAL 24 HOUR AND r.review_time
  GROUP BY r.n
)
SELECT review_id, business_id, review_time,
       CASE WHEN review_time IS NOT NULL THEN CAST(coalesce(checkins, 0) AS BIGINT) END AS checkins
FROM r LEFT JOIN found USING (n)

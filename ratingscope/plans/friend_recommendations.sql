-- Per user, the five businesses that most listed friends liked and that the user has not reviewed or tipped.
WITH pieces AS (
  SELECT DISTINCT user_id, regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS friend
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS p FROM reviewer WHERE user_id IS NOT NULL AND friends IS NOT NULL)
), friends AS (
  SELECT * FROM pieces
  WHERE friend <> user_id AND friend IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
), liked AS (
  SELECT DISTINCT user_id, business_id FROM review
  WHERE user_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4
    AND business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
), visited AS (
  SELECT user_id, business_id FROM review UNION SELECT user_id, business_id FROM tip
), counted AS (
  SELECT f.user_id, l.business_id, count(*) AS friends_liking
  FROM friends f JOIN liked l ON l.user_id = f.friend
  WHERE NOT EXISTS (SELECT 1 FROM visited v WHERE v.user_id = f.user_id AND v.business_id = l.business_id)
  GROUP BY f.user_id, l.business_id
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, friends_liking FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friends_liking DESC, business_id) AS rank FROM counted)
WHERE rank <= 5

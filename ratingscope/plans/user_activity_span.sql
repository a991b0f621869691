-- First and last dated activity, active days and events per known user.
WITH e AS (
  SELECT user_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts FROM review UNION ALL SELECT user_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END FROM tip
)
SELECT user_id, min(ts) AS first_activity, max(ts) AS last_activity,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS events
FROM e WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
GROUP BY user_id

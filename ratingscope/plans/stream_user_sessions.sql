-- Sessions of each user's review and tip times, split where the gap to the previous time exceeds 60 minutes.
WITH e AS (
  SELECT user_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                       THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts FROM review
  UNION ALL
  SELECT user_id, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                       THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END FROM tip
), f AS (
  SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
  FROM e WHERE user_id IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT user_id, ts,
         sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM f
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events
FROM g GROUP BY user_id, sid

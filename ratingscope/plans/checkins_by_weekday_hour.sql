-- Check-in times per ISO weekday and hour, all 168 cells.
WITH fc AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
  GROUP BY business_id
),
t AS (
  SELECT CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END AS ts FROM (SELECT unnest(string_split(date, ', ')) AS p FROM fc WHERE date IS NOT NULL)
), c AS (SELECT isodow(ts) AS d, hour(ts) AS h, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT CAST(d.d AS INT) AS day_of_week, CAST(h.h AS INT) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS checkins
FROM (SELECT range AS d FROM range(1, 8)) d CROSS JOIN (SELECT range AS h FROM range(0, 24)) h
LEFT JOIN c ON c.d = d.d AND c.h = h.h

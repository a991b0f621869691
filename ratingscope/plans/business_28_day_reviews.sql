-- Reviews and mean rating of each business over 28 days, for every day on which it was reviewed.
WITH r AS (
  SELECT business_id, stars, CAST(CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
            THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS DATE) AS day FROM review
  WHERE business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
), days AS (SELECT DISTINCT business_id, day FROM r WHERE day IS NOT NULL)
SELECT d.business_id, d.day, CAST(count(*) AS BIGINT) AS reviews,
       avg(r.stars) FILTER (WHERE r.stars IS NOT NULL AND NOT isnan(r.stars)) AS mean_stars
FROM days d JOIN r ON r.business_id = d.business_id AND r.day BETWEEN d.day - 27 AND d.day
GROUP BY d.business_id, d.day

-- Monthly reviews, good reviews and mean valid rating per known business.
WITH x AS (
  SELECT business_id, stars, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts FROM review
  WHERE business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
)
SELECT business_id, strftime(ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS BIGINT) AS good_reviews,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars)) AS mean_stars
FROM x WHERE ts IS NOT NULL GROUP BY business_id, strftime(ts, '%Y-%m')

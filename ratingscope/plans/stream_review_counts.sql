-- Review and good-review counts of every known business (0 without reviews).
WITH keys AS (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL),
r AS (
  SELECT business_id, count(*) AS n,
         count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 4) AS good
  FROM review WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT k.business_id, CAST(coalesce(r.n, 0) AS BIGINT) AS num_reviews, CAST(coalesce(r.good, 0) AS BIGINT) AS good_review_count
FROM keys k LEFT JOIN r ON k.business_id = r.business_id

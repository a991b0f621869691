-- Review and tip rows naming a business or user that no feed row has, per referenced id.
WITH bk AS (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL),
uk AS (SELECT DISTINCT user_id FROM reviewer WHERE user_id IS NOT NULL)
SELECT 'review' AS feed, 'unknown_business' AS reason, business_id AS ref_id, CAST(count(*) AS BIGINT) AS rows
FROM review WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM bk) GROUP BY business_id
UNION ALL
SELECT 'review', 'unknown_user', user_id, CAST(count(*) AS BIGINT)
FROM review WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM uk) GROUP BY user_id
UNION ALL
SELECT 'tip', 'unknown_business', business_id, CAST(count(*) AS BIGINT)
FROM tip WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM bk) GROUP BY business_id
UNION ALL
SELECT 'tip', 'unknown_user', user_id, CAST(count(*) AS BIGINT)
FROM tip WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM uk) GROUP BY user_id

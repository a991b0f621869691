-- Keys on two or more rows, with their copies and distinct whole-row versions.
SELECT 'business' AS table_name, business_id AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM business t WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) >= 2
UNION ALL
SELECT 'reviewer' AS table_name, user_id AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM reviewer t WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
UNION ALL
SELECT 'review' AS table_name, review_id AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM review t WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) >= 2
UNION ALL
SELECT 'checkin' AS table_name, business_id AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM checkin t WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) >= 2

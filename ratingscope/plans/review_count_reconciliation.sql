-- Stated review counts of businesses and users against the review rows delivered for them.
WITH rb AS (SELECT business_id, count(*) AS n FROM review GROUP BY business_id),
ru AS (SELECT user_id, count(*) AS n FROM review GROUP BY user_id),
b AS (SELECT business_id, max(review_count) AS stated FROM business WHERE business_id IS NOT NULL GROUP BY business_id),
u AS (SELECT user_id, max(review_count) AS stated FROM reviewer WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT 'business' AS entity, b.business_id AS id, b.stated, CAST(coalesce(rb.n, 0) AS BIGINT) AS counted,
       CAST(coalesce(rb.n, 0) - b.stated AS BIGINT) AS gap
FROM b LEFT JOIN rb ON b.business_id = rb.business_id
UNION ALL
SELECT 'user', u.user_id, u.stated, CAST(coalesce(ru.n, 0) AS BIGINT), CAST(coalesce(ru.n, 0) - u.stated AS BIGINT)
FROM u LEFT JOIN ru ON u.user_id = ru.user_id

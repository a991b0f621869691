-- Rows breaking each basic rule, per table and rule, zeros included.
SELECT 'business' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS bad_rows FROM business
UNION ALL
SELECT 'business', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM business WHERE business_id IS NOT NULL GROUP BY business_id)
UNION ALL
SELECT 'reviewer' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS bad_rows FROM reviewer
UNION ALL
SELECT 'reviewer', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM reviewer WHERE user_id IS NOT NULL GROUP BY user_id)
UNION ALL
SELECT 'review' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS bad_rows FROM review
UNION ALL
SELECT 'review', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM review WHERE review_id IS NOT NULL GROUP BY review_id)
UNION ALL
SELECT 'checkin' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS bad_rows FROM checkin
UNION ALL
SELECT 'checkin', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM checkin WHERE business_id IS NOT NULL GROUP BY business_id)
UNION ALL
SELECT 'review', 'exact_repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM review GROUP BY review_id, user_id, business_id, stars, useful, funny, cool, text, date)
UNION ALL
SELECT 'tip', 'exact_repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM tip GROUP BY user_id, business_id, text, date, compliment_count)
UNION ALL
SELECT 'review' AS table_name, 'bad_date' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS bad_rows FROM review
UNION ALL
SELECT 'tip' AS table_name, 'bad_date' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS bad_rows FROM tip
UNION ALL
SELECT 'business' AS table_name, 'bad_stars' AS rule, CAST(count(*) FILTER (WHERE stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5) AS BIGINT) AS bad_rows FROM business
UNION ALL
SELECT 'review' AS table_name, 'bad_stars' AS rule, CAST(count(*) FILTER (WHERE stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5) AS BIGINT) AS bad_rows FROM review
UNION ALL
SELECT 'review', 'unknown_business', CAST(count(*) AS BIGINT) FROM review WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
UNION ALL
SELECT 'tip', 'unknown_business', CAST(count(*) AS BIGINT) FROM tip WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
UNION ALL
SELECT 'checkin', 'unknown_business', CAST(count(*) AS BIGINT) FROM checkin WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
UNION ALL
SELECT 'review', 'unknown_user', CAST(count(*) AS BIGINT) FROM review WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'tip', 'unknown_user', CAST(count(*) AS BIGINT) FROM tip WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)

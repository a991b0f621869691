-- One row per review_id: latest parsable date, then greatest text, then greatest stars.
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END DESC NULLS LAST, text DESC NULLS LAST,
           stars DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST, useful DESC NULLS LAST,
           funny DESC NULLS LAST, cool DESC NULLS LAST, date DESC NULLS LAST) AS rn
  FROM review WHERE review_id IS NOT NULL) WHERE rn = 1

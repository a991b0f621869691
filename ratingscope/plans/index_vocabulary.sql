-- Document frequency of every indexed term.
WITH first_b AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, categories, stars, latitude, longitude,
           row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, categories NULLS FIRST, stars NULLS FIRST) AS rn
    FROM business WHERE business_id IS NOT NULL) WHERE rn = 1
),
docs AS (
  SELECT CAST(row_number() OVER (ORDER BY r.business_id NULLS FIRST, r.review_id NULLS FIRST, ts NULLS FIRST,
                                 r.stars NULLS FIRST, r.text NULLS FIRST) - 1 AS BIGINT) AS id,
         f.name AS business_name, r.business_id, r.review_id, r.text AS review_text, ts
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS ts FROM review) r JOIN first_b f ON r.business_id = f.business_id
),
toks AS (SELECT id, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{Nd}]+')) AS term FROM docs),
post AS (SELECT term, id, CAST(count(*) AS BIGINT) AS tf FROM toks GROUP BY term, id),
lens AS (SELECT id, count(*) AS dl FROM toks GROUP BY id),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM lens),
vocab AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM post GROUP BY term)
SELECT term, df FROM vocab

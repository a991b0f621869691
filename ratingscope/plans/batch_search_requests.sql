-- Ranked hits of every stored search request.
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
vocab AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM post GROUP BY term),
req AS (
  SELECT request_id, query_text, coalesce(fuzziness, 0) AS f, coalesce(top_k, 10) AS k FROM search_request
),
qt AS (
  SELECT DISTINCT request_id, f, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+')) AS qterm FROM req
), cand AS (
  SELECT qt.request_id, qt.qterm, qt.f, v.term, v.df,
         CASE WHEN qt.f = 0 THEN (CASE WHEN v.term = qt.qterm THEN 0 END)
              ELSE levenshtein(regexp_replace(v.term, '[^\x00-\x7F]', '?', 'g'), qt.qterm) END AS d
  FROM qt JOIN vocab v ON abs(length(v.term) - length(qt.qterm)) <= qt.f
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, qterm ORDER BY d, term) AS rn
                 FROM cand WHERE d <= f) WHERE rn <= 50
), exp AS (
  SELECT request_id, qterm, term, d, max(df) OVER (PARTITION BY request_id, qterm) AS dfs FROM kept
), w AS (
  SELECT e.request_id, e.qterm, p.id,
         max(ln(1 + (st.n - e.dfs + 0.5) / (e.dfs + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * l.dl / st.avgdl)) / (1 + e.d)) AS w
  FROM exp e JOIN post p ON p.term = e.term JOIN lens l ON l.id = p.id CROSS JOIN stats st
  GROUP BY e.request_id, e.qterm, p.id
), s AS (SELECT request_id, id, round(sum(w), 6) AS score FROM w GROUP BY request_id, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM s)
SELECT r.request_id, CAST(r.rank AS INT) AS rank, r.id, d.business_id, r.score
FROM ranked r JOIN req q ON q.request_id = r.request_id JOIN docs d ON d.id = r.id WHERE r.rank <= q.k

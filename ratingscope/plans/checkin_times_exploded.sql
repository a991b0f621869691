-- Each known business's first check-in record split on ', ', one row per piece.
WITH fc AS (
  SELECT business_id, CASE WHEN bool_or(date IS NULL) THEN NULL ELSE min(date) END AS date
  FROM checkin WHERE business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
  GROUP BY business_id
)
SELECT business_id, CAST(position AS INT) AS position, piece, CASE WHEN regexp_full_match(trim(piece), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(trim(piece), '%Y-%m-%d %H:%M:%S') END AS checkin_time FROM (
  SELECT business_id, unnest(range(1, len(parts) + 1)) AS position, unnest(parts) AS piece
  FROM (SELECT business_id, string_split(date, ', ') AS parts FROM fc WHERE date IS NOT NULL))

-- Per business, the three nearest others within 5 km that share a category: every pair of a category is measured.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
    categories NULLS FIRST, stars NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn
  FROM business WHERE business_id IS NOT NULL
), labels AS (
  SELECT DISTINCT business_id, latitude, longitude,
    lower(regexp_replace(p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS category
  FROM (SELECT *, unnest(string_split(categories, ',')) AS p FROM ranked WHERE rn = 1)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), pairs AS (
  SELECT DISTINCT a.business_id, b.business_id AS competitor_id,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM labels a JOIN labels b ON a.category = b.category AND a.category <> '' AND a.business_id <> b.business_id
), nearest AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS rank FROM pairs WHERE distance_km <= 5
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, competitor_id, distance_km FROM nearest WHERE rank <= 3

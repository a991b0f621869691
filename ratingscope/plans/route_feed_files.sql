-- Feed kind of each landing file from its last path component, else its whole path; NULL when none fits.
WITH f AS (SELECT file_path, count(*) AS lines, regexp_extract(file_path, '([^/]*)$', 1) AS last FROM feed_line GROUP BY file_path)
SELECT file_path,
       coalesce(CASE WHEN contains(last, 'business') THEN 'BUSINESS' WHEN contains(last, 'checkin') THEN 'CHECKIN'
                     WHEN contains(last, 'review') THEN 'REVIEW' WHEN contains(last, 'user') THEN 'USER'
                     WHEN contains(last, 'tip') THEN 'TIP' END,
                CASE WHEN contains(file_path, 'business') THEN 'BUSINESS' WHEN contains(file_path, 'checkin') THEN 'CHECKIN'
                     WHEN contains(file_path, 'review') THEN 'REVIEW' WHEN contains(file_path, 'user') THEN 'USER'
                     WHEN contains(file_path, 'tip') THEN 'TIP' END) AS feed_kind,
       CAST(lines AS BIGINT) AS lines
FROM f

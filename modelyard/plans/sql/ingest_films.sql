-- Films with release dates parsed from d-MMM-yyyy (NULL when not a real day) and missing urls as NULL.
WITH p AS (
  SELECT *, coalesce(regexp_full_match(release_date,
              '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}'), false) AS ok
  FROM films
)
SELECT item_id, title,
       CASE WHEN ok THEN try_strptime(printf('%04d-%02d-%02d',
                 CAST(split_part(release_date, '-', 3) AS INTEGER),
                 list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                               split_part(release_date, '-', 2)),
                 CAST(split_part(release_date, '-', 1) AS INTEGER)), '%Y-%m-%d')::DATE END AS release_date,
       CASE WHEN url IN ('', 'null') THEN NULL ELSE url END AS url
FROM p

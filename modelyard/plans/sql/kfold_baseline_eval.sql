-- Item-mean baseline over five contiguous folds of the valid log.
WITH v AS (
  SELECT *, CAST(floor((row_number() OVER (ORDER BY seq) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
), f AS (SELECT DISTINCT fold FROM v),
im AS (
  SELECT f.fold, v.item_id, avg(v.rating) AS m FROM f JOIN v ON v.fold <> f.fold GROUP BY f.fold, v.item_id
), g AS (
  SELECT f.fold, avg(v.rating) AS m FROM f JOIN v ON v.fold <> f.fold GROUP BY f.fold
), pr AS (
  SELECT v.fold, v.rating AS y, coalesce(im.m, g.m) AS p
  FROM v LEFT JOIN im ON im.fold = v.fold AND im.item_id = v.item_id LEFT JOIN g ON g.fold = v.fold
)
SELECT fold, count(*) AS n_test, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae
FROM pr GROUP BY fold

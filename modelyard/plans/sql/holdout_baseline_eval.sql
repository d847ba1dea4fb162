-- Item-mean baseline fitted on base lines, scored on each user's first ten valid lines.
WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) <= 10 AS is_test
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
), im AS (SELECT item_id, avg(rating) AS m FROM valid WHERE NOT is_test GROUP BY item_id),
g AS (SELECT avg(rating) AS m FROM valid WHERE NOT is_test),
pr AS (
  SELECT v.rating AS y, coalesce(im.m, (SELECT m FROM g)) AS p FROM valid v LEFT JOIN im USING (item_id)
  WHERE v.is_test
)
SELECT count(*) AS n, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
       sqrt(avg((ln(1 + p) - ln(1 + y)) * (ln(1 + p) - ln(1 + y)))) AS rmsle
FROM pr

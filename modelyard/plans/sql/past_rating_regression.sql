-- Least squares on the means of earlier ratings, in closed form for two features.
WITH numbered AS (
  SELECT seq, user_id, item_id, rating, row_number() OVER (ORDER BY seq) AS p, count(*) OVER () AS n
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
), lines AS (
  SELECT *, p <= (4 * n) // 5 AS is_training,
         avg(rating) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS u,
         avg(rating) OVER (PARTITION BY item_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS i
  FROM numbered
), spread AS (
  SELECT avg(u) AS mu, avg(i) AS mi, avg(rating) AS mr, var_pop(u) AS uu, var_pop(i) AS ii,
         covar_pop(u, i) AS ui, covar_pop(u, rating) AS ur, covar_pop(i, rating) AS ir
  FROM lines WHERE is_training AND u IS NOT NULL AND i IS NOT NULL
), fit AS (
  SELECT *, (ur * ii - ir * ui) / (uu * ii - ui * ui) AS b1, (ir * uu - ur * ui) / (uu * ii - ui * ui) AS b2 FROM spread
), overall AS (SELECT avg(rating) AS m FROM lines WHERE is_training),
test AS (
  SELECT seq, user_id, item_id, rating, coalesce(u, m) AS user_mean, coalesce(i, m) AS item_mean
  FROM lines CROSS JOIN overall WHERE NOT is_training
)
SELECT test.*, mr + b1 * (user_mean - mu) + b2 * (item_mean - mi) AS prediction FROM test CROSS JOIN fit

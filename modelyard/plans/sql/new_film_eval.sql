-- Errors on the films of each fold, predicted from the user's mean and genre-weighted mean of known ratings.
-- The least-squares weights for the two means solve the centred normal equations.
WITH cur AS (
  SELECT user_id, item_id, rating FROM ratings WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) = 1
), links AS (
  SELECT DISTINCT item_id, genre_id FROM film_genres
), shared AS (
  SELECT a.item_id, b.item_id AS other, count(*) AS w FROM links a JOIN links b USING (genre_id) GROUP BY ALL
), folds AS (
  SELECT unnest(range(5)) AS k
), views AS (
  SELECT k, a.user_id, a.item_id, any_value(a.rating) AS y, any_value(a.item_id % 5 = k) AS is_new, avg(b.rating) AS u,
         coalesce(sum(w * b.rating) / sum(w), avg(b.rating)) AS g
  FROM cur a CROSS JOIN folds
  LEFT JOIN cur b ON a.user_id = b.user_id AND a.item_id <> b.item_id AND b.item_id % 5 <> k
  LEFT JOIN shared s ON s.item_id = a.item_id AND s.other = b.item_id
  GROUP BY k, a.user_id, a.item_id
), sums AS (
  SELECT k, avg(y) AS my, avg(u) AS mu, avg(g) AS mg, var_pop(u) AS uu, var_pop(g) AS gg,
         covar_pop(u, g) AS ug, covar_pop(u, y) AS uy, covar_pop(g, y) AS gy
  FROM views WHERE NOT is_new AND u IS NOT NULL GROUP BY k
), weights AS (
  SELECT k, my, mu, mg, (uy * gg - gy * ug) / (uu * gg - ug * ug) AS wu, (gy * uu - uy * ug) / (uu * gg - ug * ug) AS wg FROM sums
)
SELECT k::INT AS fold, count(u) AS n_scored, count(*) - count(u) AS n_unscored, sqrt(avg((u - y) ** 2)) AS user_mean_rmse,
       sqrt(avg((my + wu * (u - mu) + wg * (g - mg) - y) ** 2)) AS genre_rmse
FROM views LEFT JOIN weights USING (k) WHERE is_new GROUP BY k

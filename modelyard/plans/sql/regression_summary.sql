-- MSE, RMSE, MAE, R squared and explained variance per model.
WITH current_rating AS (
  SELECT user_id, item_id, rating AS truth FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
  WHERE rn = 1
), scored AS (
  SELECT p.model, p.prediction, c.truth,
         p.prediction IS NOT NULL AND NOT isnan(p.prediction) AND c.truth IS NOT NULL AS ok
  FROM (SELECT DISTINCT model, user_id, item_id, prediction FROM rating_predictions) p
  LEFT JOIN current_rating c USING (user_id, item_id)
), s AS (
  SELECT model, count(*) FILTER (WHERE ok) AS n,
         avg(CASE WHEN ok THEN (prediction - truth) * (prediction - truth) END) AS mse,
         avg(CASE WHEN ok THEN abs(prediction - truth) END) AS mae,
         var_pop(CASE WHEN ok THEN truth END) AS var_y,
         avg(CASE WHEN ok THEN truth END) AS mean_y
  FROM scored GROUP BY model
), ev AS (
  SELECT model, avg((prediction - mean_y) * (prediction - mean_y)) AS explained_variance
  FROM scored JOIN s USING (model) WHERE ok GROUP BY model
)
SELECT model, n, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN var_y > 0 THEN 1 - mse / var_y END AS r2, explained_variance
FROM s LEFT JOIN ev USING (model)

-- RMSE and MAE per model and normalised user occupation (NULL is a group).
WITH current_rating AS (
  SELECT user_id, item_id, rating AS truth FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
  WHERE rn = 1
), occ AS (
  SELECT user_id, CASE WHEN lower(trim(any_value(occupation))) IN ('', 'null') THEN NULL
                       ELSE lower(trim(any_value(occupation))) END AS occupation
  FROM users GROUP BY user_id
), used AS (
  SELECT p.model, p.prediction - c.truth AS err, o.occupation
  FROM (SELECT DISTINCT model, user_id, item_id, prediction FROM rating_predictions) p
  JOIN current_rating c USING (user_id, item_id)
  LEFT JOIN occ o USING (user_id)
  WHERE p.prediction IS NOT NULL AND NOT isnan(p.prediction)
)
SELECT model, occupation, count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
FROM used GROUP BY model, occupation

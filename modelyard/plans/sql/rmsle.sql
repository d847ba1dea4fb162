-- Root mean squared log error per model; predictions <= -1 are skipped.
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
), used AS (SELECT *, ok AND prediction > -1 AS ok2 FROM scored)
SELECT model, count(*) FILTER (WHERE ok2) AS n, count(*) FILTER (WHERE NOT ok2) AS n_skipped,
       sqrt(avg(CASE WHEN ok2 THEN (ln(1 + prediction) - ln(1 + truth)) * (ln(1 + prediction) - ln(1 + truth)) END)) AS rmsle
FROM used GROUP BY model

-- Ordinary least squares of the current rating on the two models' mean predictions per pair.
WITH current_rating AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
  WHERE rn = 1
), p AS (
  SELECT user_id, item_id,
         avg(prediction) FILTER (WHERE model = 'item_mean_v1') AS x1,
         avg(prediction) FILTER (WHERE model = 'factor_r10') AS x2
  FROM (SELECT DISTINCT model, user_id, item_id, prediction FROM rating_predictions
        WHERE prediction IS NOT NULL AND NOT isnan(prediction)) d
  GROUP BY 1, 2
), d AS (
  SELECT p.x1, p.x2, c.rating AS y FROM p JOIN current_rating c USING (user_id, item_id)
  WHERE p.x1 IS NOT NULL AND p.x2 IS NOT NULL
), m AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my FROM d),
s AS (
  SELECT sum((x1 - m1) * (x1 - m1)) AS s11, sum((x2 - m2) * (x2 - m2)) AS s22,
         sum((x1 - m1) * (x2 - m2)) AS s12, sum((x1 - m1) * (y - my)) AS s1y, sum((x2 - m2) * (y - my)) AS s2y
  FROM d CROSS JOIN m
), w AS (
  SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS w1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS w2
  FROM s
), b AS (SELECT my - w1 * m1 - w2 * m2 AS b0, w1, w2, n FROM m CROSS JOIN w)
SELECT n, b0 AS intercept, w1 AS w_item_mean_v1, w2 AS w_factor_r10,
       (SELECT sqrt(avg((y - (b0 + w1 * x1 + w2 * x2)) * (y - (b0 + w1 * x1 + w2 * x2)))) FROM d) AS rmse
FROM b

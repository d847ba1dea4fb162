-- Difference of two models' squared errors on common pairs, with a standard error clustered by user.
WITH truth AS (
  SELECT user_id, item_id, rating FROM ratings WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) = 1
), errors AS (
  SELECT model, user_id, item_id, (avg(DISTINCT prediction) - any_value(rating)) ** 2 AS error
  FROM rating_predictions JOIN truth USING (user_id, item_id) WHERE isfinite(prediction) GROUP BY ALL
), differences AS (
  SELECT a.model AS model_a, b.model AS model_b, user_id, a.error - b.error AS d
  FROM errors a JOIN errors b USING (user_id, item_id) WHERE a.model < b.model
), users AS (
  SELECT model_a, model_b, user_id, sum(d - m) AS s, count(*) AS pairs, any_value(m) AS mean_diff
  FROM (SELECT *, avg(d) OVER (PARTITION BY model_a, model_b) AS m FROM differences) GROUP BY ALL
), spread AS (
  SELECT model_a, model_b, sum(pairs)::BIGINT AS n, count(*) AS n_users, any_value(mean_diff) AS mean_diff,
         CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(s * s)) / sum(pairs) END AS se
  FROM users GROUP BY ALL
)
SELECT *, mean_diff - 1.96 * se AS ci_low, mean_diff + 1.96 * se AS ci_high,
       CASE WHEN mean_diff + 1.96 * se < 0 THEN model_a WHEN mean_diff - 1.96 * se > 0 THEN model_b END AS better
FROM spread

-- Quality of the first ten recommendations per model and decile of user activity.
WITH relevant AS (
  SELECT user_id, item_id FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS age
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5)
  WHERE age = 1 AND rating >= 4
), n_rel AS (
  SELECT user_id, count(*) AS r FROM relevant GROUP BY user_id
), activity AS (
  SELECT user_id, sum(line) AS n_lines
  FROM (SELECT user_id, 1 AS line FROM ratings UNION ALL SELECT user_id, 0 FROM recommendations)
  GROUP BY user_id
), deciles AS (
  SELECT user_id, (10 * (rank() OVER (ORDER BY n_lines) - 1) // count(*) OVER () + 1)::INT AS decile FROM activity
), lists AS (
  SELECT model, user_id, item_id, row_number() OVER (PARTITION BY model, user_id ORDER BY min(rank), item_id) AS pos
  FROM recommendations GROUP BY model, user_id, item_id
), hits AS (
  SELECT model, user_id, pos, row_number() OVER (PARTITION BY model, user_id ORDER BY pos) AS nth
  FROM lists JOIN relevant USING (user_id, item_id) WHERE pos <= 10
), per_list AS (
  SELECT model, user_id, count(*) AS hits, sum(nth::DOUBLE / pos) AS precisions FROM hits GROUP BY model, user_id
), users AS (
  SELECT model, user_id FROM lists
  UNION
  SELECT model, user_id FROM (SELECT DISTINCT model FROM recommendations) CROSS JOIN n_rel
)
SELECT model, decile, count(*) AS n_users, avg(coalesce(precisions / least(r, 10), 0)) AS map_at_k,
       avg(coalesce(hits, 0) / 10.0::DOUBLE) AS precision_at_k, avg(coalesce(hits::DOUBLE / r, 0)) AS recall_at_k
FROM users JOIN deciles USING (user_id) LEFT JOIN per_list USING (model, user_id) LEFT JOIN n_rel USING (user_id)
GROUP BY model, decile

-- For each recommended film, the most similar other film that the user currently rates at least 4.
WITH cur AS (
  SELECT user_id, item_id, rating FROM ratings WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) = 1
), norms AS (
  SELECT item_id, sqrt(sum(rating * rating)) AS norm FROM cur GROUP BY item_id
), dots AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
  FROM cur a JOIN cur b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL
), reasons AS (
  SELECT r.user_id, r.item_id, j AS reason_item_id, dot / (x.norm * y.norm) AS similarity
  FROM (SELECT DISTINCT user_id, item_id FROM recommendations) r
  JOIN cur ON cur.user_id = r.user_id AND cur.rating >= 4 JOIN dots ON i = r.item_id AND j = cur.item_id
  JOIN norms x ON x.item_id = i JOIN norms y ON y.item_id = j
  QUALIFY row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY round(similarity, 9) DESC, j) = 1
)
SELECT model, user_id, rank, recommendations.item_id, reason_item_id, title AS reason_title, similarity
FROM recommendations LEFT JOIN reasons USING (user_id, item_id) LEFT JOIN films ON films.item_id = reason_item_id

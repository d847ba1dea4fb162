-- Ten most popular (distinct raters over valid lines) films each user has no line for.
WITH pop AS (
  SELECT item_id, count(DISTINCT user_id) AS n_users FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 GROUP BY item_id
), users AS (SELECT DISTINCT user_id FROM ratings),
seen AS (SELECT DISTINCT user_id, item_id FROM ratings),
cand AS (
  SELECT u.user_id, p.item_id, p.n_users,
         row_number() OVER (PARTITION BY u.user_id ORDER BY p.n_users DESC, p.item_id) AS rk
  FROM users u CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = p.item_id)
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, n_users FROM cand WHERE rk <= 10

-- Most popular unseen films (from base lines) against each user's first ten valid lines, at 10.
WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) <= 10 AS is_test
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
), base AS (SELECT * FROM valid WHERE NOT is_test),
pop AS (SELECT item_id, count(DISTINCT user_id) AS n_users FROM base GROUP BY item_id),
test_users AS (SELECT DISTINCT user_id FROM valid WHERE is_test),
rel AS (SELECT DISTINCT user_id, item_id FROM valid WHERE is_test),
n_rel AS (SELECT user_id, count(*) AS r FROM rel GROUP BY user_id),
cand AS (
  SELECT u.user_id, p.item_id,
         row_number() OVER (PARTITION BY u.user_id ORDER BY p.n_users DESC, p.item_id) AS pos
  FROM test_users u CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.user_id = u.user_id AND b.item_id = p.item_id)
), lists AS (SELECT * FROM cand WHERE pos <= 10),
hits AS (
  SELECT l.user_id, l.pos, rel.item_id IS NOT NULL AS hit FROM lists l LEFT JOIN rel USING (user_id, item_id)
), run AS (
  SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS h
  FROM hits
), per_user AS (
  SELECT n.user_id, n.r,
         coalesce(sum(CASE WHEN run.hit THEN run.h::DOUBLE / run.pos END), 0) AS sp,
         count(*) FILTER (WHERE run.hit) AS nh
  FROM n_rel n LEFT JOIN run USING (user_id) GROUP BY n.user_id, n.r
)
SELECT count(*) AS n_users, avg(sp / least(r, 10)) AS map_at_k, avg(nh / 10.0) AS precision_at_k,
       avg(nh::DOUBLE / r) AS recall_at_k
FROM per_user

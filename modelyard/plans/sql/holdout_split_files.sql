-- Each user's lines 1..10 by seq are test candidates; the first 100000 candidates in seq order are test.
WITH c AS (
  SELECT seq, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS cnt FROM ratings
), capped AS (
  SELECT seq FROM c WHERE cnt BETWEEN 1 AND 10 ORDER BY seq LIMIT 100000
)
SELECT CASE WHEN r.seq IN (SELECT seq FROM capped) THEN 'test' ELSE 'base' END AS role,
       r.seq, r.user_id, r.item_id, r.rating, r.rated_at
FROM ratings r

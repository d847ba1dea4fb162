-- The 20 films with the most distinct raters over valid lines, with titles.
WITH c AS (
  SELECT item_id, count(DISTINCT user_id) AS n_users FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 GROUP BY item_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n_users DESC, item_id) AS INTEGER) AS rank, item_id, n_users FROM c
)
SELECT r.rank, r.item_id, f.title, r.n_users FROM r LEFT JOIN films f USING (item_id) WHERE r.rank <= 20

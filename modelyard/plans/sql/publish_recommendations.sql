-- Lists without seen, unknown or repeated films, filled up to ten with popular ones.
WITH marked AS (
  SELECT r.model, r.user_id, r.rank, r.item_id,
         NOT EXISTS (SELECT 1 FROM ratings s WHERE s.user_id = r.user_id AND s.item_id = r.item_id)
         AND EXISTS (SELECT 1 FROM films f WHERE f.item_id = r.item_id)
         AND row_number() OVER (PARTITION BY r.model, r.user_id, r.item_id ORDER BY r.rank) = 1 AS fit
  FROM recommendations r
), own AS (
  SELECT model, user_id, item_id, row_number() OVER (PARTITION BY model, user_id ORDER BY rank) AS rank
  FROM marked WHERE fit QUALIFY rank <= 10
), short AS (
  SELECT l.model, l.user_id, count(o.item_id) AS size
  FROM (SELECT DISTINCT model, user_id FROM marked) l LEFT JOIN own o USING (model, user_id) GROUP BY ALL HAVING count(o.item_id) < 10
), popular AS (
  SELECT item_id, count(DISTINCT user_id) AS n_users FROM ratings JOIN films USING (item_id)
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 GROUP BY item_id
), extra AS (
  SELECT model, user_id, item_id, size + row_number() OVER (PARTITION BY model, user_id ORDER BY n_users DESC, item_id) AS rank
  FROM short CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM ratings s WHERE s.user_id = short.user_id AND s.item_id = p.item_id)
    AND NOT EXISTS (SELECT 1 FROM own o WHERE o.model = short.model AND o.user_id = short.user_id AND o.item_id = p.item_id)
  QUALIFY rank <= 10
), published AS (
  SELECT model, user_id, rank, item_id, 'model' AS source FROM own
  UNION ALL SELECT model, user_id, rank, item_id, 'popular' FROM extra
)
SELECT model, user_id, CAST(rank AS INTEGER) AS rank, item_id, title, source FROM published JOIN films USING (item_id)

-- Coverage, Gini index, novelty and mean genre distance of each model's lists of known films.
WITH entries AS (
  SELECT DISTINCT model, user_id, item_id FROM recommendations SEMI JOIN films USING (item_id)
), counts AS (
  SELECT model, item_id, count(e.user_id) AS x
  FROM (SELECT DISTINCT model FROM entries) CROSS JOIN films LEFT JOIN entries e USING (model, item_id) GROUP BY model, item_id
), ranked AS (
  SELECT model, x, row_number() OVER (PARTITION BY model ORDER BY x) AS i, count(*) OVER (PARTITION BY model) AS f FROM counts
), spread AS (
  SELECT model, avg((x > 0)::INT) AS coverage, sum((2 * i - f - 1) * x) / (any_value(f) * sum(x)) AS gini FROM ranked GROUP BY model
), popularity AS (
  SELECT item_id, count(DISTINCT user_id) AS u FROM ratings GROUP BY item_id
), surprise AS (
  SELECT model, count(DISTINCT user_id) AS n_lists,
         avg(log2(((SELECT count(DISTINCT user_id) FROM ratings) + 1) / (coalesce(u, 0) + 1))) AS novelty
  FROM entries LEFT JOIN popularity USING (item_id) GROUP BY model
), sets AS (
  SELECT item_id, list(DISTINCT genre_id) AS g FROM film_genres SEMI JOIN genres USING (genre_id) GROUP BY item_id
), listed AS (
  SELECT model, user_id, item_id, g FROM entries JOIN sets USING (item_id)
), distances AS (
  SELECT a.model, a.user_id, avg(1 - len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g)))) AS d
  FROM listed a JOIN listed b ON a.model = b.model AND a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL
)
SELECT model, n_lists, coverage, gini, novelty, (SELECT avg(d) FROM distances WHERE distances.model = spread.model) AS diversity
FROM spread JOIN surprise USING (model)

-- Films rated (current ratings) and mean rating per user and known genre.
WITH c AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
  WHERE rn = 1
), links AS (
  SELECT DISTINCT l.item_id, l.genre_id, g.genre FROM film_genres l JOIN genres g USING (genre_id)
)
SELECT c.user_id, links.genre_id, links.genre, count(*) AS n_items, avg(c.rating) AS mean_rating
FROM c JOIN links USING (item_id) GROUP BY 1, 2, 3

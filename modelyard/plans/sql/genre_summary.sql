-- Films, rating lines and mean valid rating per genre.
WITH links AS (
  SELECT DISTINCT item_id, genre_id FROM film_genres WHERE genre_id IN (SELECT genre_id FROM genres)
), per_item AS (
  SELECT item_id, count(*) AS lines, sum(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 THEN rating END) AS s,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) AS c
  FROM ratings GROUP BY item_id
), per_genre AS (
  SELECT genre_id, count(*) AS n_items, coalesce(sum(lines), 0) AS n_lines, sum(s) AS s, sum(c) AS c
  FROM links LEFT JOIN per_item USING (item_id) GROUP BY genre_id
)
SELECT g.genre_id, g.genre, coalesce(p.n_items, 0)::BIGINT AS n_items, coalesce(p.n_lines, 0)::BIGINT AS n_lines,
       CASE WHEN p.c > 0 THEN p.s / p.c END AS mean_rating
FROM genres g LEFT JOIN per_genre p USING (genre_id)

-- Each linked film's known genre ids in ascending order and their names in the same order.
WITH links AS (SELECT DISTINCT item_id, genre_id FROM film_genres)
SELECT l.item_id,
       coalesce(list(g.genre_id ORDER BY g.genre_id) FILTER (WHERE g.genre IS NOT NULL), []::INTEGER[]) AS genre_ids,
       coalesce(list(g.genre ORDER BY g.genre_id) FILTER (WHERE g.genre IS NOT NULL), []::VARCHAR[]) AS genres
FROM links l LEFT JOIN genres g USING (genre_id)
GROUP BY l.item_id

-- Genre rows that have a name and an index.
SELECT genre, genre_id FROM genres
WHERE genre IS NOT NULL AND genre NOT IN ('', 'null') AND genre_id IS NOT NULL

-- Activity profile of every user over valid lines.
SELECT user_id, count(*) AS n_lines, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5 GROUP BY user_id

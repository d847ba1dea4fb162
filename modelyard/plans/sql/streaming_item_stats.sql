-- Per film over valid lines: line count, mean rating and latest non-null time.
SELECT item_id, count(*) AS n_lines, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
GROUP BY item_id

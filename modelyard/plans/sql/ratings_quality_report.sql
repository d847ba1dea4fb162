-- Problem counts in the rating log.
WITH late AS (
  SELECT rated_at, max(rated_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ratings
)
SELECT (SELECT count(*) FROM ratings) AS n_lines,
       (SELECT count(*) FROM ratings WHERE rating IS NULL) AS n_null_rating,
       (SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5)) AS n_bad_rating,
       (SELECT count(*) FROM ratings WHERE rated_at IS NULL) AS n_null_time,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings) d) AS n_resent,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM ratings GROUP BY 1, 2 HAVING count(*) >= 2) p) AS n_repeated_pairs,
       (SELECT count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)) AS n_unknown_user,
       (SELECT count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.item_id = r.item_id)) AS n_unknown_item,
       (SELECT count(*) FROM late WHERE rated_at < before) AS n_late

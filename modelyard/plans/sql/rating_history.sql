WITH versions AS (
  SELECT user_id, item_id, rating, seq, rated_at
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY seq DESC) = 1
)
SELECT user_id, item_id, rating, seq, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at NULLS FIRST) AS valid_to
FROM versions

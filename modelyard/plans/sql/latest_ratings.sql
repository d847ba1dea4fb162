-- Current rating per (user, item): latest valid line, NULL time oldest, ties to greater seq.
SELECT user_id, item_id, rating, rated_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
WHERE rn = 1

-- Each user's five most recent valid lines.
SELECT user_id, rank, seq, item_id, rating, rated_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, seq DESC) AS INTEGER) AS rank
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) t
WHERE rank <= 5

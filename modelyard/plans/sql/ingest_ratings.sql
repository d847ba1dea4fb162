-- Valid lines of the log, unchanged.
SELECT seq, user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
